"""Versioned folders with a commit log, so readers never see a partial write.

A writer puts each new state in ``{root}/v/{version}/`` and, once every part is
complete, appends one row to ``{root}/commits``. Readers take the greatest
committed version. Nothing is deleted or overwritten, so a reader of an older
version is never disturbed and a stopped writer leaves no visible trace.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_COMMIT_SCHEMA = "version STRING, committed_at TIMESTAMP, part STRING, row_count BIGINT"


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/v/{version}"


def commit(spark: SparkSession, root: str, version: str, counts: dict[str, int]) -> None:
    """Marks ``version`` complete; its parts must all be written already."""
    rows = [(version, part, int(n)) for part, n in counts.items()]
    df = spark.createDataFrame(rows, "version STRING, part STRING, row_count BIGINT").select(
        "version", F.current_timestamp().alias("committed_at"), "part", "row_count"
    )
    df.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/commits")


def missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was ever written there; any other failure must stop the job."""
    return error.getCondition() == "PATH_NOT_FOUND"


def current_version(spark: SparkSession, root: str) -> str | None:
    """The greatest committed version, or ``None`` when nothing was committed."""
    try:
        log = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{root.rstrip('/')}/commits")
    except AnalysisException as error:
        if missing(error):
            return None
        raise
    row = log.agg(F.max("version").alias("v")).first()
    return None if row is None else row["v"]
