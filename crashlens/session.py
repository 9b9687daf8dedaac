"""Session settings the jobs are tuned for, and where to cut lineage.

The analyses never change the caller's session.  :func:`build_session` is a
convenience for scripts and tests; on a cluster the submitter's session is used
as it is, and these settings belong in its configuration.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the plans rely on: adaptive execution re-plans joins with measured
# sizes (broadcast only below the threshold), coalesces small shuffle
# partitions and splits skewed join partitions at runtime.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "crashlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * 1024 ** 2,
                           minimum: int = 200) -> int:
    """A starting shuffle partition count for ``input_bytes`` of input.

    Adaptive execution coalesces partitions that turn out small but cannot
    split an ordinary oversized one, so start from enough partitions for the
    largest stage (about ``target_bytes`` each) and let it merge.  Use the
    result for ``spark.sql.shuffle.partitions``.
    """
    return max(minimum, -(-input_bytes // target_bytes))


def shared_folder(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints and staged tables
    (``spark.checkpoint.dir``), or None when the session names none."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def checkpoint_dir(spark: SparkSession) -> str:
    """Like :func:`shared_folder`, but a session that names no folder gets one
    when it runs on this machine alone, and raises on a cluster: a
    machine-local folder would not survive the loss of an executor."""
    path = shared_folder(spark)
    if path:
        return path
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crashlens-"))
    return spark.sparkContext.getCheckpointDir()
