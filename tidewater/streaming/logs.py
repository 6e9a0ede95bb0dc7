"""The log alert stream: drain the queue landing, parse, dead-letter the bad, one digest per batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.logs import alert_rows, dead_letters, digest, in_polls, parse_log_messages
from tidewater.streaming.runner import read_landing, run_to_end, write_batch

LOG_MESSAGES = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("delivery_attempt", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])


#: Messages that a poll, and so a digest, holds at most.
MAX_MESSAGES = 100


def alert_batch_handler(out: str, hook: Callable[[str, int], None] | None = None, max_messages: int = MAX_MESSAGES) -> Callable[[DataFrame, int], None]:
    """foreachBatch body: write the alerts, dead letters and digests of the batch, which is taken in polls of ``max_messages``.

    Each poll with alerts gives one digest; its number is the batch's times 2^32, plus the poll's.
    ``hook(stage, batch_id)`` is called between the writes; raising from it abandons the batch
    uncommitted, as a crash would.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_log_messages(in_polls(batch, max_messages)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(alert_rows(parsed, keep=("poll",)), out, "alerts", batch_id)
            if hook:
                hook("alerts", batch_id)
            write_batch(dead_letters(parsed), out, "dead_letter", batch_id)
            if hook:
                hook("dead_letter", batch_id)
            written = batch.sparkSession.read.parquet(f"{out}/alerts/batch_id={batch_id}")
            if not written.isEmpty():
                write_batch(digest(written, F.col("poll") + (batch_id << 32)).withColumnRenamed("batch_id", "digest_id"), out, "outbox", batch_id)
        finally:
            parsed.unpersist()

    return handle


def run_log_alerts(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_batch: int | None = None,
                   hook: Callable[[str, int], None] | None = None, max_messages: int = MAX_MESSAGES) -> None:
    """Drain the queue landing at ``source`` through the alert job; outputs under ``out``."""
    stream = read_landing(spark, source, LOG_MESSAGES, max_files_per_batch)
    run_to_end(stream, alert_batch_handler(out, hook, max_messages), checkpoint)


def drain_batch_handler(out: str, max_messages: int = MAX_MESSAGES) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(in_polls(batch, max_messages), out, "drained", batch_id)

    return handle


def run_drain(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_batch: int | None = None, max_messages: int = MAX_MESSAGES) -> None:
    """Take every landed message exactly once, columns unchanged; ``batch_id`` and ``poll`` name the at most ``max_messages`` taken together."""
    run_to_end(read_landing(spark, source, LOG_MESSAGES, max_files_per_batch), drain_batch_handler(out, max_messages), checkpoint)


def alerts_of(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/alerts").select("pubsub_id", "message_id", "severity", "text_payload", "publish_time")
