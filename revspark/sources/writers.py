"""Table and report writers.

Writers never overwrite a caller's folder unless asked: the default mode is
``errorifexists``, so an existing table at the path is left as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> str:
    """Write ``df`` as a table at ``path`` and return the path."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_report(report: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> str:
    """Write a report (CSV gets a header line), in as many files as it needs."""
    writer = report.write.format(fmt).mode(mode)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)
    return path
