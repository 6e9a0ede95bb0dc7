"""Reports for the people who call the listing agents, and on the daily listing loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.latest import current_call_list, latest_note_per_listing
from tidewater.operators.merges import filled
from tidewater.plans.listings import AS_OF, notes_sync
from tidewater.schemas import ADDRESS, PHONE
from tidewater.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def spelt_alike() -> list[Column]:
    """A phone's digits as ``_digits`` (NULL without any), and an address without edge blanks and the case of A-Z as ``_street``."""
    digits = F.regexp_replace(PHONE, "[^0-9]", "")
    return [F.when(digits != "", digits).alias("_digits"), F.translate(F.trim(ADDRESS), UPPER, LOWER).alias("_street")]


def unattached_notes(notes: DataFrame, listings: DataFrame) -> DataFrame:
    """``notes`` whose exact phone and address no listing has, with ``near_matches``: the listed pairs that differ in spelling only."""
    pairs = listings.select(PHONE, ADDRESS).distinct()
    lost = notes.join(pairs, [PHONE, ADDRESS], "left_anti").select(notes.columns)
    alike = pairs.select(*spelt_alike()).groupBy("_digits", "_street").agg(F.count(F.lit(1)).alias("_n"))
    found = lost.select("*", *spelt_alike()).join(alike, ["_digits", "_street"], "left")
    return found.select(*notes.columns, F.coalesce("_n", F.lit(0)).alias("near_matches"))


def unattached_notes_report(spark: SparkSession, folder: str) -> DataFrame:
    """The newest note of each phone and address that no stored listing takes, misspelt ones told from those without a listing."""
    notes = latest_note_per_listing(read_table(spark, folder, "listing_notes"))
    return unattached_notes(notes, read_table(spark, folder, "home_listings"))


def listing_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing key's distinct prices, with the first and last load that showed them and the number of such loads."""
    loads = read_table(spark, folder, "listing_loads").where("ListPrice is not null")
    # Repeated rows of a load count once.
    shown = loads.groupBy("ListingKey", "ListPrice", "load_ts").agg(F.lit(1).alias("one"))
    return shown.groupBy("ListingKey", "ListPrice").agg(F.min("load_ts").alias("first_load"), F.max("load_ts").alias("last_load"), F.count("one").alias("loads"))


def calls_by_agent(call_list: DataFrame) -> DataFrame:
    """One row per agent phone, compared exactly: the listings to talk about, sorted by address with a NULL first.

    The call list has each address once, so an agent's addresses are as many as their listings.
    """
    # Wrapped in a struct, because a plain collect_list leaves NULL out.
    addresses = F.transform(F.sort_array(F.collect_list(F.struct(ADDRESS))), lambda a: a[ADDRESS])
    called = F.count_if(F.col("ALREADY_CALLED") != "")
    return call_list.groupBy(PHONE).agg(F.count(F.lit(1)).alias("listings"), addresses.alias("addresses"), F.sum("ListPrice").alias("total_price"), called.alias("already_called"))


def agent_call_plan(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Today's call list, after the notes sync, as one row per agent phone."""
    return calls_by_agent(current_call_list(notes_sync(spark, folder, as_of)))


def load_turnover(loads: DataFrame) -> DataFrame:
    """Per ``load_ts``: the listings in the load, those ``added``, those ``returned`` after missing the load before, and those ``gone`` since it."""
    shown = loads.groupBy("ListingKey", "load_ts").agg(F.lit(1).alias("_one"))
    seen_before = F.lag("load_ts").over(Window.partitionBy("ListingKey").orderBy("load_ts"))
    # Windows without a key hold one small row per load.
    by_time = Window.orderBy("load_ts")
    calendar = loads.select("load_ts").distinct().withColumn("_before", F.lag("load_ts").over(by_time))
    counts = shown.withColumn("_seen", seen_before).join(calendar, "load_ts").groupBy("load_ts").agg(
        F.count("_one").alias("listings"), F.count_if(F.col("_seen").isNull()).alias("added"), F.count_if(F.col("_seen") < F.col("_before")).alias("returned"),
    )
    stayed = F.col("listings") - F.col("added") - F.col("returned")
    return counts.withColumn("gone", F.coalesce(F.lag("listings").over(by_time) - stayed, F.lit(0)))


def listing_load_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """How many listings each daily load adds, brings back and drops, so that incomplete loads show."""
    return load_turnover(read_table(spark, folder, "listing_loads"))


def call_progress(notes: DataFrame) -> DataFrame:
    """Per UTC day with notes: the listings noted, and those marked as called, emailed or excluded for the first time.

    The log repeats every standing note each day; only a listing's earliest marked one counts.
    """
    marks = {"first_called": "ALREADY_CALLED", "first_emailed": "SEND_EMAIL", "first_excluded": "EXCLUDE_FROM_CALLS"}
    daily = notes.groupBy(PHONE, ADDRESS, F.to_date("ts_job").alias("day")).agg(*[F.max(filled(F.col(c))).alias(name) for name, c in marks.items()])
    earlier = Window.partitionBy(PHONE, ADDRESS).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    first = [(F.col(name) & ~F.coalesce(F.max(name).over(earlier), F.lit(False))).alias(name) for name in marks]
    days = daily.select("day", *first).groupBy("day").agg(F.count(F.lit(1)).alias("listings"), *[F.count_if(name).alias(name) for name in marks])
    # One small row per day.
    return days.withColumn("called_so_far", F.sum("first_called").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)))


def call_progress_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the calling goes: listings called, emailed and excluded for the first time on each day."""
    return call_progress(read_table(spark, folder, "listing_notes"))


def once_excluded(call_list: DataFrame, notes: DataFrame) -> DataFrame:
    """Rows of ``call_list`` whose phone some note excluded, with the time of the last such note and of the note that lifted it.

    A listing's own newest note decides (``lifted_by`` 'own_note'), and without one its phone's newest note ('phone_note').
    """
    excludes = F.when(filled(F.col("EXCLUDE_FROM_CALLS")), F.col("ts_job"))
    phones = notes.groupBy(PHONE).agg(F.max(excludes).alias("last_excluded"), F.max("ts_job").alias("_phone_at")).where("last_excluded is not null")
    own = notes.groupBy(PHONE, ADDRESS).agg(F.max("ts_job").alias("_own_at"))
    found = call_list.select(ADDRESS, PHONE).join(phones, PHONE).join(own, [PHONE, ADDRESS], "left")
    lifted_by = F.when(F.col("_own_at").isNotNull(), "own_note").otherwise("phone_note")
    return found.select(ADDRESS, PHONE, "last_excluded", lifted_by.alias("lifted_by"), F.coalesce("_own_at", "_phone_at").alias("lifted_at"))


def lifted_exclusions(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Listings on today's call list whose agent was once marked do-not-call, to look at before anyone calls them."""
    return once_excluded(current_call_list(notes_sync(spark, folder, as_of)), read_table(spark, folder, "listing_notes"))
