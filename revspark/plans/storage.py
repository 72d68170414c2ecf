"""Where jobs keep the tables they build.

Built tables (clean reviews, products, the joined analytics and feature tables)
are written once and read back, which cuts the lineage: a lost executor costs a
re-read of stored files, not a recomputation from the raw inputs, and every
report scans narrow Parquet columns instead of re-parsing JSON.

The location is the shared folder the cluster names in ``spark.checkpoint.dir``.
Only when the session has none (a local run) does the job pick a fresh local
folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCK = threading.RLock()
# Tables built in this process: (application id, purpose, inputs) -> path.
_BUILT: dict[tuple, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="revspark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_table_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/revspark/{purpose}-{uuid.uuid4().hex[:12]}"


def _files_state(spark: SparkSession, path: str) -> tuple:
    """Number, size and latest change of a stored table's files, from their listing alone."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    # Without their content, files cost next to nothing, so few tasks do for any number.
    listed = files.select("length", "modificationTime").coalesce(8)
    return tuple(listed.agg(F.count("*"), F.sum("length"), F.max("modificationTime")).first())


def built_table(spark: SparkSession, purpose: str, inputs: tuple, build) -> DataFrame:
    """Read the table built for ``purpose`` from the tables at ``inputs`` in this
    application. ``build(path)`` builds it the first time it is asked for, and again
    once any file of the inputs has changed."""
    key = (spark.sparkContext.applicationId, purpose, inputs, tuple(_files_state(spark, path) for path in inputs))
    with _LOCK:
        path = _BUILT.get(key)
        if path is None:
            path = new_table_path(spark, purpose)
            build(path)
            _BUILT[key] = path
    return spark.read.parquet(path)
