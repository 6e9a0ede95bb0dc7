"""Keyed updates and deletes, each returning the next state of the table.

Plain Parquet has no MERGE or DELETE, so every step is a join or a filter whose output replaces
the table.  Joins are equi-joins on the note keys; the note side is already reduced to one row per
key, so Spark may broadcast it when its measured size is under the broadcast threshold and falls
back to a shuffle join (with AQE skew splitting for a hot phone) beyond it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.latest import latest_note_per_listing, latest_note_per_phone
from tidewater.schemas import ANNOTATIONS, ADDRESS, GOLD_COLUMNS, GOLD_METRICS, PHONE


def _copy_from_match(listings: DataFrame, notes: DataFrame, keys: list[str], cols: list[str], tag: str, at: str | None = None) -> DataFrame:
    """Left-join ``notes`` (unique on ``keys``) and overwrite ``cols`` on matched rows, '' and NULL included.

    With ``at``, a column of ``listings``, a key may have many notes, of which the one with ``since <= at < until`` counts.
    """
    times = ["since", "until"] if at else []
    right = notes.select(*[F.col(c).alias(f"{tag}{c}") for c in [*dict.fromkeys([*keys, *cols]), *times]], F.lit(True).alias(f"{tag}matched"))
    on = [F.col(k) == F.col(f"{tag}{k}") for k in keys]
    if at:
        on += [F.col(f"{tag}since") <= F.col(at), F.col(at) < F.col(f"{tag}until")]
    joined = listings.join(right, on, "left")
    matched = F.col(f"{tag}matched").isNotNull()
    out = [F.when(matched, F.col(f"{tag}{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c) for c in listings.columns]
    return joined.select(*out)


def phone_exclusion_merge(listings: DataFrame, latest_phone_notes: DataFrame, at: str | None = None) -> DataFrame:
    """Every listing whose phone equals a note's phone takes that note's exclusion flag.

    Equality is exact: '' matches '', NULL matches nothing (an equi-join never matches NULL).
    """
    return _copy_from_match(listings, latest_phone_notes, [PHONE], ["EXCLUDE_FROM_CALLS"], "_p_", at)


def listing_notes_merge(listings: DataFrame, latest_pair_notes: DataFrame, at: str | None = None) -> DataFrame:
    """Every listing whose phone and address both equal a note's takes all four annotations of it."""
    return _copy_from_match(listings, latest_pair_notes, [PHONE, ADDRESS], ANNOTATIONS, "_n_", at)


def filled(c: Column) -> Column:
    """True when a cell holds at least one character (a lone blank counts); NULL and '' do not."""
    return F.coalesce(F.length(c) > 0, F.lit(False))


def excluded_listing_delete(listings: DataFrame) -> DataFrame:
    """Remove rows whose exclusion flag holds any text at all ('x', 'no', ' ')."""
    return listings.filter(~filled(F.col("EXCLUDE_FROM_CALLS")))


def unworked() -> Column:
    """True for rows with no call, email or note annotation; the exclusion flag plays no part."""
    return ~(filled(F.col("ALREADY_CALLED")) | filled(F.col("SEND_EMAIL")) | filled(F.col("NOTES")))


def stale_listing_purge(listings: DataFrame, as_of: date) -> DataFrame:
    """Remove the unworked rows loaded (UTC date) before ``as_of``; a row without a load stamp is never stale."""
    return listings.filter(~F.coalesce(unworked() & (F.to_date("ingestion_ts") < F.lit(as_of)), F.lit(False)))


def annotated(listings: DataFrame, notes: DataFrame) -> DataFrame:
    """``listings`` with the newest notes copied onto them: first the phone-wide exclusion, then the listing's own note.

    The order lets a listing's own note with a blank flag survive a phone-wide exclusion.
    """
    return listing_notes_merge(phone_exclusion_merge(listings, latest_note_per_phone(notes)), latest_note_per_listing(notes))


def notes_sync(listings: DataFrame, notes: DataFrame, as_of: date) -> DataFrame:
    """Copy the newest notes onto the listings, then drop excluded and stale rows."""
    return stale_listing_purge(excluded_listing_delete(annotated(listings, notes)), as_of)


def merge_upsert(target: DataFrame, source: DataFrame, key: str = "id", update: list[str] = GOLD_METRICS,
                 columns: list[str] = GOLD_COLUMNS) -> DataFrame:
    """Upsert ``source`` (unique on ``key``) into ``target``.

    Matched target rows take ``update`` from the source, NULL included; their other columns stay.
    Unmatched target rows are kept; source keys absent from the target are inserted.  NULL keys
    never match.
    """
    src = source.select(*[F.col(c).alias(f"_s_{c}") for c in columns]).withColumn("_s_present", F.lit(True))
    tgt = target.select(*columns)
    skey, tkey = F.col(f"_s_{key}"), F.col(key)
    joined = tgt.withColumn("_t_present", F.lit(True)).join(src, tkey == skey, "full_outer")
    t_present = F.col("_t_present").isNotNull()
    s_present = F.col("_s_present").isNotNull()
    out = []
    for c in columns:
        if c in update:
            out.append(F.when(s_present, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(t_present, F.col(c)).otherwise(F.col(f"_s_{c}")).alias(c))
    return joined.select(*out)
