"""Streaming jobs over crash extracts that arrive as files.

All three jobs read a folder of files with a fixed schema given at read time
and keep their progress in a checkpoint folder, so they can be stopped and
restarted any number of times: a restart resumes after the last committed
micro-batch, and a batch interrupted before its commit is replayed.

* :func:`ingest_units` appends arriving unit rows to a Parquet table.  The
  file sink records committed files in its own log, so readers of the table
  never see a file twice or a file of an unfinished batch.
* :func:`running_make_counts` keeps the number of unit rows per make in the
  state store and publishes the whole (small) table of counts after every
  batch into a folder of its own, ``batch=<id>``; a replayed batch rewrites
  its own folder, and :func:`read_counts` reads the newest one, so a reader
  never sees a table half written.
* :func:`speeding_makes_stream` maintains report 10's triple counts per make
  as charges arrive, against fixed person and unit tables.

``trigger="available"`` processes what is in the folder and stops (a
scheduled run); ``trigger="interval"`` keeps running and starts a micro-batch
every ``interval``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens import schema
from crashlens.functions.predicates import licensed, speeding
from crashlens.operators.fanout import join_counts
from crashlens.operators.ranking import keep_top_values
from crashlens.plans.reports import top_colors, top_plate_states
from crashlens.sources.csv import READ_OPTIONS
from crashlens.sources.sink import is_complete, newest_complete
from crashlens.sources.tables import CrashTables


def read_stream(spark: SparkSession, source_dir: str, table: str, source_format: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``table`` rows from files arriving in ``source_dir``."""
    reader = spark.readStream.schema(schema.struct_type(table)).format(source_format)
    if source_format == "csv":
        reader = reader.options(**READ_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir)


def _start(writer, trigger: str, interval: str, path: str | None = None) -> StreamingQuery:
    if trigger == "available":
        writer = writer.trigger(availableNow=True)
    elif trigger == "interval":
        writer = writer.trigger(processingTime=interval)
    else:
        raise ValueError(f"trigger must be 'available' or 'interval', not {trigger!r}")
    return writer.start(path) if path else writer.start()


def ingest_units(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                 source_format: str = "parquet", trigger: str = "available",
                 interval: str = "1 minute", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append unit rows arriving in ``source_dir`` to the Parquet table ``sink_dir``."""
    stream = read_stream(spark, source_dir, schema.UNITS, source_format, max_files_per_trigger)
    writer = (stream.writeStream.format("parquet").outputMode("append")
                    .option("checkpointLocation", checkpoint_dir))
    return _start(writer, trigger, interval, sink_dir)


def _publish(sink_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(f"{sink_dir.rstrip('/')}/batch={batch_id:012d}")

    return write


def read_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The newest table of counts published to ``sink_dir``."""
    return spark.read.parquet(newest_complete(spark, f"{sink_dir.rstrip('/')}/batch=*"))


def running_make_counts(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                        source_format: str = "parquet", trigger: str = "available",
                        interval: str = "1 minute",
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``VEH_MAKE_ID, count`` over units arriving in ``source_dir``.

    Counts live in the state store (one row per make, NULL a make of its own)
    and the full table is published under ``sink_dir`` after each batch; read
    it with :func:`read_counts`.
    """
    stream = read_stream(spark, source_dir, schema.UNITS, source_format, max_files_per_trigger)
    counts = stream.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("count"))
    writer = (counts.writeStream.outputMode("complete").foreachBatch(_publish(sink_dir))
                    .option("checkpointLocation", checkpoint_dir))
    return _start(writer, trigger, interval)


def speeding_weights(t: CrashTables) -> DataFrame:
    """Per crash and make: licensed persons times qualifying units.

    A speeding charge of the crash adds this many triples to the make.
    Qualifying units have a top-ten colour and a top-25 plate state over the
    fixed unit table, as in report 10.
    """
    units = keep_top_values(keep_top_values(t.units, "VEH_LIC_STATE_ID", top_plate_states(t)),
                            "VEH_COLOR_ID", top_colors(t))
    persons = t.persons.where(licensed())
    return join_counts([(persons, []), (units, ["VEH_MAKE_ID"])], "CRASH_ID") \
        .withColumnRenamed("_pairs", "weight")


def speeding_makes_stream(spark: SparkSession, t: CrashTables, source_dir: str, sink_dir: str,
                          checkpoint_dir: str, weights_dir: str, source_format: str = "parquet",
                          trigger: str = "available", interval: str = "1 minute",
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep report 10's triple counts per make as charges arrive.

    The per-crash weights of the fixed tables are computed once and stored in
    ``weights_dir`` (a folder under the shared checkpoint folder), so each
    micro-batch joins its charges with a stored table instead of recomputing
    the fixed side.  A restart goes on with the stored weights, so all charges
    of one stream are weighed alike.  Counts are summed in the state store, one row per make,
    and published like those of :func:`running_make_counts`.
    """
    if not is_complete(spark, weights_dir):
        speeding_weights(t).write.mode("overwrite").parquet(weights_dir)
    weights = spark.read.parquet(weights_dir)
    charges = read_stream(spark, source_dir, schema.CHARGES, source_format, max_files_per_trigger)
    counts = (charges.where(speeding()).select("CRASH_ID")
                     .join(weights, "CRASH_ID", "inner")
                     .groupBy("VEH_MAKE_ID").agg(F.sum("weight").cast("bigint").alias("count")))
    writer = (counts.writeStream.outputMode("complete").foreachBatch(_publish(sink_dir))
                    .option("checkpointLocation", checkpoint_dir))
    return _start(writer, trigger, interval)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``available`` run to finish, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
