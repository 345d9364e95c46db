"""Session settings and shared storage locations.

The settings here are what the jobs are tuned for: adaptive execution (so
shuffle partitions coalesce on small inputs and skewed join partitions split
on large ones), UTC session time and Arrow transfer for the few Python steps.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings every job expects; ``build_session`` applies them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "taskpulse",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    On a cluster leave ``master`` as None so spark-submit decides, and size
    ``shuffle_partitions`` so one partition holds roughly 128-256 MB of
    shuffle data at the target scale.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` (or a checkpoint folder set on the
    SparkContext).  Without one, a local session (a notebook or a unit test)
    gets a fresh folder under the system temp dir; a cluster session raises,
    because a machine-local folder is not shared between executors.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = sc.getCheckpointDir()
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
        value = tempfile.mkdtemp(prefix="taskpulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def default_output_root(spark: SparkSession) -> str:
    """Where jobs store their tables unless told otherwise."""
    return f"{shared_dir(spark)}/taskpulse/tables"
