"""Readers with explicit schemas, category combining and table writers."""

from revspark.sources.readers import (
    combine_category_reviews,
    read_category_files,
    read_product_lines,
    read_reviews,
)
from revspark.sources.writers import write_report, write_table

__all__ = [
    "combine_category_reviews",
    "read_category_files",
    "read_product_lines",
    "read_reviews",
    "write_report",
    "write_table",
]
