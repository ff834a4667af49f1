"""Spark session and lineage helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "intentlake",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job relies on.

    Times are UTC everywhere; AQE re-plans joins and coalesces partitions at
    run time and splits skewed join partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, else one under the warehouse.

    The warehouse directory is the session's shared table location, so the
    fallback stays on shared storage on a cluster.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return warehouse.rstrip("/") + "/_checkpoints"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Cut the lineage of an iterative result.

    The frame is checkpointed reliably into the shared checkpoint folder, so
    a lost executor does not replay earlier iterations and later plans start
    from a plain scan instead of re-analysing a long lineage.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint(eager=True)


def write_once(df: DataFrame) -> DataFrame:
    """The same rows, written as a table in the shared checkpoint folder and read back from there.

    For results that are joined with themselves again and again. A checkpoint keeps the size that Spark guessed for the
    plan it cut, and a join multiplies the guesses of its sides, so after some ten rounds planning takes minutes for
    numbers of millions of digits. A written table has its true size.
    """
    spark, path = df.sparkSession, f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
