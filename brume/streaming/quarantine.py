"""Setting aside the documents that a stream of landed copies brings and that break a rule.

Each copy (path and landing time) is quarantined once. The stream's state remembers the
copies it set aside, so one that arrives again in a later micro-batch, or after a restart,
is not written again. Only rejected copies are remembered, a small share of all.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brume import schemas
from brume.operators.documents import judge_copies
from brume.sources import versions

REJECTS = "source_path STRING, landed_at TIMESTAMP, reason STRING, batch_id BIGINT"


def start_quarantine(spark: SparkSession, landing_dir: str, quarantine_root: str, checkpoint_dir: str,
                     files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Starts the quarantine over a folder of landed copies (Parquet, ``RAW_DOCUMENTS`` schema).

    Every copy is judged, not only the latest of its path. A micro-batch's rejects are written
    to a folder of their own and then committed under the batch's number, so a batch that is
    redone after a stop adds nothing twice and leaves nothing half-written in view.
    """
    reader = spark.readStream.schema(schemas.RAW_DOCUMENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    judged = judge_copies(reader.parquet(landing_dir)).where("reason IS NOT NULL")
    rejects = judged.select("source_path", "landed_at", "reason").dropDuplicates(["source_path", "landed_at"])

    def write(batch: DataFrame, batch_id: int) -> None:
        stream = json.loads(spark.read.text(f"{checkpoint_dir}/metadata").first()[0])["id"]
        part = f"batch:{stream}:{batch_id}"
        if part in _committed(spark, quarantine_root):
            return
        version = versions.new_version()
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        rows.write.parquet(versions.version_path(quarantine_root, version))
        versions.commit(spark, quarantine_root, version, {part: -1})

    writer = rejects.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def _committed(spark: SparkSession, root: str) -> dict[str, str]:
    """The version of each finished micro-batch."""
    if versions.current_version(spark, root) is None:
        return {}
    return {r["part"]: r["version"] for r in spark.read.parquet(f"{root.rstrip('/')}/commits").collect()}


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """``(source_path, landed_at, reason, batch_id)`` of every copy set aside by finished micro-batches."""
    paths = [versions.version_path(root, v) for v in _committed(spark, root).values()]
    return spark.read.schema(REJECTS).parquet(*paths) if paths else spark.createDataFrame([], REJECTS)
