"""Intermediate tables in the cluster's shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from intentlake.session import checkpoint_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps start from a plain scan, so a lost executor costs no more than the tasks it was running, and a
    table that several steps read is computed once.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
