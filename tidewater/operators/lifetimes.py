"""Many daily notes syncs at once: how long each listing stays in the table, and its annotations on any day.

What a sync leaves on a listing depends on the newest notes and on the listing as it was loaded, not on
the syncs before.  So the run that deletes a listing follows from the stretches of runs in which its
newest notes exclude it or leave it unworked, and no sync has to wait for the one before.

Runs are numbered 0, 1, ... in date order.  A note holds from run ``since`` on, before run ``until``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.latest import latest_per_key
from tidewater.operators.merges import filled, listing_notes_merge, phone_exclusion_merge, unworked
from tidewater.schemas import ADDRESS, ANNOTATIONS, PHONE

NEVER = (1 << 31) - 1
EXCLUDED = "EXCLUDE_FROM_CALLS"


def first_run_at(times: list[datetime], at: Column) -> Column:
    """Number of the first run of ``times``, which ascend, that isn't before ``at``; their count if there is none."""
    return F.size(F.filter(F.array(*[F.lit(t) for t in times]), lambda t: t < at))


def loaded(listings: DataFrame, days: list[date]) -> DataFrame:
    """``listings`` with ``entered``, the run of ``days`` on their load's UTC date, and ``ages``, the first run that may purge them.

    Rows without a load stamp are there from the first run on, and never purged.
    """
    numbers = listings.sparkSession.createDataFrame(list(zip(days, range(len(days)))), "_day date, _run int")
    placed = listings.join(F.broadcast(numbers), F.to_date("ingestion_ts") == F.col("_day"), "left")
    return placed.select(*listings.columns, F.coalesce("_run", F.lit(0)).alias("entered"), (F.col("_run") + 1).alias("ages"))


def newest_notes(notes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The newest note of each phone, and of each phone and address, for all runs; ``notes`` have ``since``, the first run that knows them."""

    def over_time(keys: list[str], order: list[str]) -> DataFrame:
        newest = latest_per_key(notes, [*keys, "since"], order, notes.columns)
        return newest.withColumn("until", F.coalesce(F.lead("since").over(Window.partitionBy(*keys).orderBy("since")), F.lit(NEVER)))

    return over_time([PHONE], ["ts_job", *ANNOTATIONS, ADDRESS]), over_time([PHONE, ADDRESS], ["ts_job", *ANNOTATIONS])


def annotated_at(listings: DataFrame, phone_notes: DataFrame, own_notes: DataFrame, at: str) -> DataFrame:
    """``listings`` with their annotations after the sync of the run in column ``at``."""
    return listing_notes_merge(phone_exclusion_merge(listings, phone_notes, at), own_notes, at)


def _first(spans: str, since: Column, until: Column) -> Column:
    """The first run from ``since`` on, before ``until``, that lies in any of ``spans``; NULL if there is none."""
    inside = F.filter(spans, lambda s: F.greatest(s["since"], since) < F.least(s["until"], until))
    return F.array_min(F.transform(inside, lambda s: F.greatest(s["since"], since)))


def lifetimes(listings: DataFrame, phone_notes: DataFrame, own_notes: DataFrame, runs: int) -> DataFrame:
    """``listings`` with ``gone``, the run of ``runs`` whose sync deletes them, and ``fate``: 'excluded', 'purged' or 'kept' (``gone`` is NULL).

    ``listings`` are as loaded, with ``entered`` and ``ages``.  A phone's exclusion counts until the listing has a note of its own.
    """
    span = F.struct("since", "until")
    wide = phone_notes.groupBy(F.col(PHONE).alias("_w_phone")).agg(
        F.min("since").alias("_w_since"), F.collect_list(F.when(filled(F.col(EXCLUDED)), span)).alias("_w_excluded"),
    )
    own = own_notes.groupBy(F.col(PHONE).alias("_o_phone"), F.col(ADDRESS).alias("_o_address")).agg(
        F.min("since").alias("_o_since"), F.collect_list(F.when(filled(F.col(EXCLUDED)), span)).alias("_o_excluded"),
        F.collect_list(F.when(unworked(), span)).alias("_o_unworked"),
    )
    joined = listings.join(wide, F.col(PHONE) == F.col("_w_phone"), "left")
    joined = joined.join(own, [F.col(PHONE) == F.col("_o_phone"), F.col(ADDRESS) == F.col("_o_address")], "left")
    never = F.lit(NEVER)
    entered, ages, noted = F.col("entered"), F.coalesce("ages", never), F.coalesce("_o_since", never)
    excluded = F.least(
        _first("_o_excluded", entered, never), _first("_w_excluded", entered, noted),
        F.when(filled(F.col(EXCLUDED)) & (entered < F.least(noted, F.col("_w_since"))), entered),
    )
    purged = F.least(_first("_o_unworked", ages, never), F.when(unworked() & (ages < noted), ages))
    ends = joined.select(*listings.columns, F.coalesce(excluded, never).alias("_excluded"), F.coalesce(purged, never).alias("_purged"))
    gone = F.least("_excluded", "_purged")
    fate = F.when(gone >= runs, "kept").when(F.col("_excluded") <= F.col("_purged"), "excluded").otherwise("purged")
    return ends.select(*listings.columns, F.when(gone < runs, gone).alias("gone"), fate.alias("fate"))
