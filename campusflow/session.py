"""A SparkSession configured for the platform's jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps (days and hours are UTC calendar units),
# adaptive execution for runtime coalescing and skew splitting, and no web UI.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(
    master: str | None = None, app_name: str = "campusflow", conf: dict[str, str] | None = None
) -> SparkSession:
    """Build (or reuse) a session with :data:`DEFAULT_CONF` plus ``conf``.

    On a cluster leave ``master`` unset so that spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for reliable checkpoints, if any."""
    d = spark.sparkContext.getCheckpointDir()
    return d or spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode one is created when none is set.

    On a cluster the folder must be shared by all executors, so it has to come from
    the deployment (``spark.checkpoint.dir``); only a single-machine session may fall
    back to a fresh local scratch folder.
    """
    d = checkpoint_dir(spark)
    if d:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(d)
        return d
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    import tempfile

    d = tempfile.mkdtemp(prefix="campusflow-checkpoints-")
    spark.sparkContext.setCheckpointDir(d)
    return d
