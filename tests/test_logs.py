"""Log parsing rules, digests and the alert stream's exactly-once behaviour across restarts.

The log entries below are made up for the tests.
"""

import json
import tempfile

import pytest
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from tidewater.operators.numbering import numbered
from tidewater.streaming import logs as stream
from tidewater.streaming.logs import LOG_MESSAGES


def message(i, data):
    raw = data if isinstance(data, bytes) else data.encode("utf-8")
    return (f"m{i}", datetime(2024, 1, 1, 0, i % 60, tzinfo=timezone.utc), None, bytearray(raw))


BASE = {"insertId": "a", "severity": "ERROR", "timestamp": "2024-06-01T12:00:00Z"}

ENTRIES = [
    {**BASE, "textPayload": "boom"},
    {**BASE, "textPayload": "", "protoPayload": {"status": {"message": "denied"}}},
    {**BASE, "jsonPayload": {}, "protoPayload": {"b": 1, "a": 2}},
    {**BASE, "jsonPayload": {"z": 1, "y": [1, 2]}},
    {**BASE},
    {**BASE, "severity": None, "insertId": None, "textPayload": "ok"},
    {"severity": "ERROR", "timestamp": "2024-06-01T12:00:00Z", "textPayload": "no id"},
    {**BASE, "protoPayload": None, "textPayload": "x"},
    {**BASE, "protoPayload": {"status": None}},
    {**BASE, "timestamp": "not a time", "textPayload": "x"},
    {**BASE, "timestamp": "2026-06-10T14:15:05-04:00", "textPayload": "é ünïcode"},
    {**BASE, "protoPayload": {"status": "text"}},
    {**BASE, "protoPayload": {"status": 7}, "textPayload": ""},
]


def frame(spark, extra=()):
    rows = [message(i, json.dumps(e)) for i, e in enumerate(ENTRIES)]
    rows += [message(100 + i, d) for i, d in enumerate(extra)]
    return spark.createDataFrame(rows, LOG_MESSAGES)


def landing(spark, files):
    """A queue landing folder with several small Parquet files (one per list entry)."""
    root = tempfile.mkdtemp(prefix="queue-")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, LOG_MESSAGES).coalesce(1).write.parquet(f"{root}/log_messages_{i:03d}.parquet")
    return root


def test_row_numbers_follow_the_order(spark):
    rows = [(i * 7919 % 1000 // 3, i) for i in range(2000)] + [(None, -1)]
    frame = spark.createDataFrame(rows, "a long, b long").repartition(5)
    got = numbered(frame, [F.asc_nulls_first("a"), F.desc("b")]).collect()
    wanted = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, -r[1]))
    assert [(r["a"], r["b"]) for r in sorted(got, key=lambda r: r["row"])] == wanted
    assert sorted(r["row"] for r in got) == list(range(1, 2002))
