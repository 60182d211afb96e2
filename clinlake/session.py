"""Session settings shared by every clinical job.

Jobs compute calendar days, months and hours in UTC, so the session zone is
pinned to UTC.  Adaptive query execution stays on so that shuffle partition
counts and join strategies follow the real data size, and skewed joins are
split at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "clinlake", **extra: str) -> SparkSession:
    """Create (or reuse) a session with the clinical defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**UTC_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC; every date rule in the library assumes it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, model files and stream state.

    The cluster names it in ``spark.checkpoint.dir``.  Only a session on one
    machine may leave it unset: its folder is then ``_checkpoints`` under the
    session's warehouse folder.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared checkpoint folder: computed once, and safe from lost executors."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
