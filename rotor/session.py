"""Session construction and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "rotor",
    extra: dict | None = None,
) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE re-plans joins and coalesces partitions at run time, and splits skewed
    join partitions. The session time zone is UTC: timestamps in the tables are
    instants, and Korean market days are derived explicitly where needed.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written run outputs.

    It is the cluster's ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``). Jobs that write state or run outputs
    refuse to run without one rather than fall back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and (own := spark.sparkContext.getCheckpointDir()):
        root = own.rstrip("/").rpartition("/")[0]  # each session adds a random folder of its own
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running jobs that write"
        )
    return root.rstrip("/")
