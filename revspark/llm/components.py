"""Connected components, and keeping intermediate rows in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revspark.operators.components import components
from revspark.plans.storage import checkpoint_root, new_table_path

__all__ = ["components", "kept", "stored"]


def kept(frame: DataFrame) -> DataFrame:
    """The rows, written to the session's shared checkpoint folder, so that later steps don't repeat the work."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The rows as a table in the shared folder. Its size is known, so Spark broadcasts it if it is small."""
    path = new_table_path(frame.sparkSession, purpose)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
