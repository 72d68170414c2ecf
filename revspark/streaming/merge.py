"""Keyed tables that grow by batches and never lose a stored row.

A merge only adds files: it appends the rows of its batch and leaves all stored
files as they are. The current table is the best row per key over everything
stored. A batch that was cut short and is replayed stores some rows twice, which
changes no best row, so a stop at any moment loses and doubles nothing.

The table is partitioned by a column that is a function of the key (a period of
review time, or a hash bucket), so every copy of a key lies in one partition and a
reader of some partitions reads and compares only these. ``rewrite_keyed_table``
stores the current rows alone in a new table, for when outdated copies pile up.

The table carries a small ``_keyed_table`` description (key columns and
partition column); a merge refuses a folder that does not carry one.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revspark.operators.cleaning import keep_best_per_key

DESCRIPTION = "_keyed_table"
DESCRIPTION_SCHEMA = "keys string, partition_column string, schema string, layout string"


def hash_bucket(columns: Sequence[str], buckets: int) -> Column:
    """A stable bucket number in [0, buckets) from the given columns."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(buckets)).cast("int")


def _description_path(path: str) -> str:
    return f"{path.rstrip('/')}/{DESCRIPTION}"


def create_keyed_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    keys: Sequence[str],
    partition_column: str,
    layout: str = "",
) -> None:
    """Create an empty keyed table at ``path`` (which must not exist yet).

    ``layout`` records how the partition column is derived from the key, so
    every later merge derives it the same way."""
    spark.createDataFrame([], schema).write.mode("errorifexists").partitionBy(partition_column).parquet(path)
    description = spark.createDataFrame(
        [(",".join(keys), partition_column, schema.json(), layout)], DESCRIPTION_SCHEMA
    )
    description.coalesce(1).write.mode("errorifexists").json(_description_path(path))


def _description(spark: SparkSession, path: str):
    return spark.read.schema(DESCRIPTION_SCHEMA).json(_description_path(path)).first()


def table_layout(spark: SparkSession, path: str) -> str:
    """The layout a keyed table was created with."""
    return _description(spark, path)["layout"] or ""


def read_keyed_table(
    spark: SparkSession, path: str, order: Sequence[Column], partitions: Sequence | None = None
) -> DataFrame:
    """The current rows of a keyed table: per key, the first stored row under ``order``.

    With ``partitions``, only rows of these partition values (None for NULL) are read."""
    info = _description(spark, path)
    stored = spark.read.schema(T.StructType.fromJson(json.loads(info["schema"]))).parquet(path)
    if partitions is not None:
        part = F.col(info["partition_column"])
        wanted = part.isin([v for v in partitions if v is not None])
        stored = stored.where(wanted | part.isNull() if None in partitions else wanted)
    return keep_best_per_key(stored, info["keys"].split(","), order)


def _append(rows: DataFrame, path: str, part: str) -> None:
    # Rebalancing keeps a partition's rows in few files, yet splits very many.
    rows.hint("rebalance", part).write.mode("append").partitionBy(part).parquet(path)


def merge_best(spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str]) -> list:
    """Add the rows of a batch to the keyed table at ``path``. Returns the partition
    values they belong to: bounded by the partitioning, never by the number of rows."""
    info = _description(spark, path)
    if info is None or info["keys"].split(",") != list(keys):
        raise ValueError(f"{path} is not a keyed table on {list(keys)}")
    part = info["partition_column"]
    batch = updates.select(*T.StructType.fromJson(json.loads(info["schema"])).names)
    touched = [r[0] for r in batch.select(part).distinct().collect()]
    if touched:
        _append(batch, path, part)
    return touched


def rewrite_keyed_table(spark: SparkSession, path: str, new_path: str, order: Sequence[Column]) -> None:
    """Create a keyed table at ``new_path`` with only the current rows of the one at ``path``."""
    info = _description(spark, path)
    schema = T.StructType.fromJson(json.loads(info["schema"]))
    create_keyed_table(spark, new_path, schema, info["keys"].split(","), info["partition_column"], info["layout"] or "")
    _append(read_keyed_table(spark, path, order), new_path, info["partition_column"])
