"""How likely a person was to be killed, going by the circumstances of the crash.

A logistic regression on the coded columns of the person and of their unit.  The
columns that record the outcome are left out.  Spark's own learner reads the
training rows in every step, so they stay where they are.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.plans.persons import PERSON, UNIT, was_killed
from crashlens.sources.tables import CrashTables, crash_query

PERSON_COLUMNS = ("PRSN_TYPE_ID", "PRSN_OCCPNT_POS_ID", "PRSN_GNDR_ID", "PRSN_EJCT_ID", "PRSN_REST_ID", "PRSN_AIRBAG_ID",
                  "PRSN_HELMET_ID", "PRSN_SOL_FL", "DRVR_LIC_TYPE_ID")
UNIT_COLUMNS = ("UNIT_DESC_ID", "VEH_BODY_STYL_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_AREA_1_ID", "FORCE_DIR_1_ID", "CONTRIB_FACTR_1_ID")
HASHED = 1 << 14


def circumstances(t: CrashTables) -> DataFrame:
    """One row per person: ``killed`` and the ``circumstances`` as ``column=value`` texts.

    Of several rows of a person or unit the largest value of each column
    counts.  A person without a units row has the circumstances of the person alone.
    """
    decade = F.floor(F.max("PRSN_AGE") / 10).cast("string").alias("AGE_DECADE")
    people = t.persons.groupBy(*PERSON).agg(was_killed().alias("killed"), decade, *(F.max(c).alias(c) for c in PERSON_COLUMNS))
    units = t.units.groupBy(*UNIT).agg(*(F.max(c).alias(c) for c in UNIT_COLUMNS))
    known = [F.concat(F.lit(f"{c}="), F.coalesce(c, F.lit(""))) for c in ("AGE_DECADE", *PERSON_COLUMNS, *UNIT_COLUMNS)]
    return people.join(units, UNIT, "left").select(*PERSON, "killed", F.array(*known).alias("circumstances"))


@crash_query
def fatal_injury_risk(t: CrashTables, fold: int = 5) -> DataFrame:
    """``killed`` and ``risk``, from 0 to 1, of every person in the crashes whose
    number is divisible by ``fold``; the model learns from the other crashes only.

    Where nobody or everybody among those was killed, all get one smoothed share.
    """
    people = circumstances(t)
    judged = F.col("CRASH_ID") % fold == 0
    learnt = people.where(~judged).select("circumstances", F.col("killed").cast("double").alias("label"))
    n, killed = learnt.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    wanted = people.where(judged)
    if not 0 < killed < n:
        return wanted.select(*PERSON, "killed", F.lit((killed + 1) / (n + 2)).alias("risk"))
    steps = [HashingTF(inputCol="circumstances", outputCol="features", numFeatures=HASHED, binary=True),
             LogisticRegression(maxIter=50, regParam=1e-4)]
    scored = Pipeline(stages=steps).fit(learnt).transform(wanted)
    return scored.select(*PERSON, "killed", vector_to_array("probability")[1].alias("risk"))
