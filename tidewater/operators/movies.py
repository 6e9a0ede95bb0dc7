"""Movie feed steps: page outcomes, batch records with arrival order, cleaning, dedup and top-k.

A batch is one run of one feed, ``(feed, run_date)``.  Arrival order inside a batch is
``seq``, rising by page then position.  Where it has to be free of gaps, it is computed from
per-page record counts (one small row per page), so no task ever holds a whole batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.contracts import movie_contract, split_valid
from tidewater.schemas import BATCH, MOVIE_COLUMNS
from tidewater.session import checkpoint_root
from tidewater.sources.pages import json_array_elements, latest_landing

PAGE = BATCH + ["page"]
# Statuses that are retried: rate limit, server errors, and a connection error (no status).
TRANSIENT = [429, 500, 502, 503, 504]


def _transient(status):
    return status.isNull() | status.isin(TRANSIENT)


def fetch_outcomes(movie_pages: DataFrame) -> DataFrame:
    """Per requested page: attempts, final status, fetched/failed, whether it was retried, whether a fatal status occurred.

    One partial aggregate; "retried" compares the earliest transient attempt with the first success.
    """
    order = F.struct("fetched_at", "fetch_id")
    status = F.col("http_status")
    first_ok = F.min(F.when(status == 200, order))
    first_transient = F.min(F.when(_transient(status), order))
    agg = movie_pages.groupBy(*PAGE).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("fetched_at", "fetch_id", "http_status")).alias("_last"),
        first_ok.alias("_ok"),
        first_transient.alias("_tr"),
        F.max(F.when(~_transient(status) & (status != 200), F.lit(True)).otherwise(F.lit(False))).alias("fatal"),
    )
    retried = F.col("_tr").isNotNull() & (F.col("_ok").isNull() | (F.col("_tr") < F.col("_ok")))
    return agg.select(
        *PAGE, "attempts", F.col("_last.http_status").cast("int").alias("final_status"),
        F.when(F.col("_ok").isNotNull(), F.lit("fetched")).otherwise(F.lit("failed")).alias("outcome"),
        retried.alias("retried"), "fatal",
    )


def fetched_pages(movie_pages: DataFrame) -> DataFrame:
    """The successful landing that counts for each page: latest fetched_at, then largest fetch_id.

    A partial ``max(struct)`` aggregate, so a page landed very many times costs one row per task.
    """
    cols = movie_pages.select(*PAGE, "fetched_at", "fetch_id", "body", "http_status")
    return latest_landing(cols, PAGE, ["fetched_at", "fetch_id"])


def parsed_pages(movie_pages: DataFrame) -> DataFrame:
    """The fetched pages, each with its records as the array ``_e``."""
    return fetched_pages(movie_pages).select(*PAGE, "fetch_id", json_array_elements(F.col("body"), "results").alias("_e"))


def batch_records(movie_pages: DataFrame) -> DataFrame:
    """Every record of every fetched page.

    Columns: feed, run_date, page, fetch_id, pos, record, value, seq.  ``seq`` is the number of
    records on earlier pages of the batch plus the position.  The per-page counts (one small row
    per page) get a running sum per batch and are joined back on the page key; the page rows are
    already partitioned by that key, so only the small side moves and no task holds a batch.
    """
    pages = parsed_pages(movie_pages)
    count = F.coalesce(F.size(F.col("_e")), F.lit(0))
    sizes = pages.select(*PAGE, F.when(count < 0, F.lit(0)).otherwise(count).alias("_n"))
    before = Window.partitionBy(*BATCH).orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*PAGE, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return unnested(pages.join(offsets, PAGE), F.col("_offset"))


def unnested(pages: DataFrame, first: Column) -> DataFrame:
    """One row per record of ``pages``; ``seq`` counts on from ``first`` within a page."""
    recs = pages.select(*PAGE, "fetch_id", first.alias("_first"), F.posexplode("_e").alias("pos", "_r"))
    return recs.select(
        *PAGE, "fetch_id", F.col("pos").cast("int").alias("pos"), F.col("_r.record").alias("record"),
        F.col("_r.value").alias("value"), (F.col("_first") + F.col("pos")).cast("long").alias("seq"),
    )


def batch_status(movie_pages: DataFrame, pages: int = 3) -> DataFrame:
    """Per batch: whether each of pages 1..``pages`` has a successful landing, and which are missing."""
    wanted = F.sequence(F.lit(1), F.lit(pages))
    fetched = F.collect_set(F.when((F.col("http_status") == 200) & F.col("page").between(1, pages), F.col("page")))
    status = movie_pages.groupBy(*BATCH).agg(F.array_sort(F.array_except(wanted, fetched)).alias("missing_pages"))
    return status.withColumn("complete", F.size("missing_pages") == 0)


def complete_batch_records(movie_pages: DataFrame, pages: int = 3) -> tuple[DataFrame, DataFrame]:
    """(records of batches whose pages were all fetched, report of failed batches with their missing pages).

    ``seq`` rises in arrival order but has gaps between pages, so that each page is read and parsed
    only once, without counting its records first.
    """
    status = batch_status(movie_pages, pages)
    good = status.filter("complete").select(*BATCH)
    failed = status.filter(~F.col("complete")).select(*BATCH, "missing_pages")
    return unnested(parsed_pages(movie_pages).join(good, BATCH, "left_semi"), F.shiftleft(F.col("page").cast("long"), 32)), failed


def invalid_gate(checked: DataFrame, max_invalid_share: float = 0.05) -> DataFrame:
    """Per batch: total, invalid, ratio and passed (total > 0 and invalid <= share * total; exactly 5% passes)."""
    agg = checked.groupBy(*BATCH).agg(F.count(F.lit(1)).alias("total"), F.count_if(F.size("errors") > 0).alias("invalid"))
    return agg.select(
        *BATCH, "total", "invalid",
        F.try_divide(F.col("invalid").cast("double"), F.col("total").cast("double")).alias("ratio"),
        ((F.col("total") > 0) & (F.col("invalid") <= F.lit(max_invalid_share) * F.col("total"))).alias("passed"),
    )


def fill_defaults(df: DataFrame, title: str = "Unknown Title", popularity: float = 0.0) -> DataFrame:
    """NULL title -> ``title``, NULL popularity -> ``popularity``; '' is left alone."""
    return df.fillna({"title": title, "popularity": popularity})


def dedup_first(df: DataFrame, key: str = "id", order: str = "seq", by: list[str] = BATCH) -> DataFrame:
    """Keep the first row per ``by`` + ``key`` in arrival order (smallest ``order``), as a partial aggregate."""
    rest = [c for c in df.columns if c not in by and c not in (key, order)]
    best = df.groupBy(*by, key).agg(F.min(F.struct(order, *rest)).alias("_first"))
    return best.select(*by, key, *[F.col(f"_first.{c}").alias(c) for c in [order, *rest]])


def drop_null_rows(df: DataFrame, columns: list[str] = ("release_date", "id")) -> DataFrame:
    return df.dropna(subset=list(columns))


def silver_clean(records: DataFrame, max_invalid_share: float = 0.05, materialize=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validate, gate, fill, dedup and drop undated rows: returns (silver, rejects, gate).

    Dedup runs before the undated-row drop, so an id whose first valid row has no date vanishes.
    ``materialize`` (a function DataFrame -> DataFrame, e.g. a write and read-back) is applied to
    the checked records, so the gate, the valid rows and the rejects read one parsed result
    instead of each re-parsing the pages; by default they are checkpointed into the shared
    checkpoint folder.  Either way the wide contract expressions stay out of the join plans.
    """
    checked = movie_contract(records).drop("value")
    if materialize is not None:
        checked = materialize(checked)
    else:
        checkpoint_root(checked.sparkSession)
        checked = checked.checkpoint(eager=True)
    gate = invalid_gate(checked, max_invalid_share)
    valid, rejects = split_valid(checked)
    passed_batches = gate.filter("passed").select(*BATCH)
    passed = valid.join(passed_batches, BATCH, "left_semi")
    typed = passed.select(*BATCH, "seq", *MOVIE_COLUMNS)
    silver = drop_null_rows(dedup_first(fill_defaults(typed))).select(*BATCH, *MOVIE_COLUMNS)
    return silver, rejects, gate


def top_popular(silver: DataFrame, pages: int = 3, page_size: int = 20) -> DataFrame:
    """Non-adult, non-video ids by descending popularity (ties by id), ranks 1..pages * page_size.

    The limit is the feature: a top-k that Spark runs as per-partition top-k then one small merge.
    """
    k = pages * page_size
    eligible = silver.filter(~F.coalesce(F.col("adult"), F.lit(False)) & ~F.coalesce(F.col("video"), F.lit(False)))
    best = eligible.groupBy("id").agg(F.max("popularity").alias("popularity"))
    top = best.orderBy(F.desc_nulls_last("popularity"), F.asc("id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc_nulls_last("popularity"), F.asc("id"))).cast("int"))
    return ranked.select("rank", (F.floor((F.col("rank") - 1) / page_size) + 1).cast("int").alias("page"), "id", "popularity")
