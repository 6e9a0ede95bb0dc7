"""Newest row per key with a full, deterministic tie-break.

Implemented as ``groupBy(keys).agg(max(struct(order..., rest...)))`` rather than a ranked window:
the maximum is partially aggregated in every task before the shuffle, so a key holding a third of
all rows costs one row per task on the wire, and the struct order makes the choice total.  In a
descending struct order NULL is the smallest value, which is exactly "NULLs last" (and, for the
timestamp, "NULL counts as oldest").  Strings compare by code point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.schemas import ANNOTATIONS, ADDRESS, PHONE


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], output: list[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` (NULL is one group): the row greatest on ``order``, then on the remaining columns.

    ``output`` picks and orders the returned columns (default: all input columns, input order).
    """
    output = output or df.columns
    rest = [c for c in output if c not in keys and c not in order]
    ranked = order + rest
    best = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in ranked])).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in output])


def latest_note_per_phone(notes: DataFrame) -> DataFrame:
    """Newest note per agent phone; ties to the greatest annotations (an exclusion beats a blank), then address."""
    return latest_per_key(notes, [PHONE], ["ts_job", *ANNOTATIONS, ADDRESS], notes.columns)


def latest_note_per_listing(notes: DataFrame) -> DataFrame:
    """Newest note per (phone, street address); ties to the greatest annotations."""
    return latest_per_key(notes, [PHONE, ADDRESS], ["ts_job", *ANNOTATIONS], notes.columns)


def current_call_list(listings: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Newest listing row per street address, without the load stamp; with ``by``, one such list for each value of these columns.

    The address is compared exactly; equal addresses in two cities are one group.  Ties go to the row
    greatest on the other output columns in schema order.
    """
    output = [c for c in listings.columns if c != "ingestion_ts"]
    keys = [*by, ADDRESS]
    rest = [c for c in output if c not in keys]
    best = listings.groupBy(*keys).agg(F.max(F.struct("ingestion_ts", *rest)).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in output])
