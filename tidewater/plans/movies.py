"""Movie jobs: page outcomes, landing, silver cleaning, the gold upsert, models, marts and data tests.

Each function takes the session and the folder holding ``movie_pages`` and ``movie_gold`` and
returns the job's result.  A batch is one ``(feed, run_date)``.  Writes go under a fresh run folder
in the shared work area; the seed tables are never modified.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import lax, popularity_tier as tier_of, rating_bucket as bucket_of
from tidewater.functions import safe_parse_date as parse_date, year_month_label as label_month, years_months as label_years
from tidewater.functions import months_between_calendar
from tidewater.operators import models, movies, quality
from tidewater.operators.changes import row_changes
from tidewater.operators.contracts import movie_contract, split_valid
from tidewater.operators.merges import merge_upsert
from tidewater.schemas import BATCH, GOLD, GOLD_COLUMNS, MOVIE_COLUMNS
from tidewater.session import run_folder
from tidewater.sources import files
from tidewater.sources.tables import read_table, table_path, write_partitions, write_state
from tidewater.streaming.pages import run_movie_landing
from tidewater.streaming.runner import landing_glob, read_output

AS_OF = date(2024, 3, 31)


def movie_pages(spark: SparkSession, folder: str, batch: tuple[str, date] | None = None) -> DataFrame:
    """The landed page attempts, of all batches or of one."""
    pages = read_table(spark, folder, "movie_pages")
    if batch is not None:
        pages = pages.filter((F.col("feed") == batch[0]) & (F.col("run_date") == F.lit(batch[1])))
    return pages


def _latest_batch(spark: SparkSession, folder: str) -> tuple[str, date]:
    """The batch with the latest run_date, then the greatest feed."""
    row = read_table(spark, folder, "movie_pages").select(*BATCH).orderBy(F.desc("run_date"), F.desc("feed")).first()
    return row["feed"], row["run_date"]


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    """Valid coerced records of every fetched page; the checked records are written once and read back."""
    checked = movie_contract(movies.batch_records(movie_pages(spark, folder))).drop("value")
    valid, _ = split_valid(write_state(checked, f"{run_folder(spark, 'movie_contract')}/checked"))
    return valid


def _materializer(spark: SparkSession, label: str):
    path = f"{run_folder(spark, label)}/checked"
    return lambda df: write_state(df, path)


def silver_rows(spark: SparkSession, folder: str, batch: tuple[str, date] | None = None, run_date: date | None = None) -> DataFrame:
    """The silver rows of all batches that pass, or only of one batch or one run date."""
    pages = movie_pages(spark, folder, batch)
    if run_date is not None:
        pages = pages.where(F.col("run_date") == F.lit(run_date))
    records, _ = movies.complete_batch_records(pages)
    silver, _, _ = movies.silver_clean(records, materialize=_materializer(spark, "silver_clean"))
    return silver


# --- pages, landing and records ---------------------------------------------------------------

def movie_fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested page: attempts, final status, fetched or failed, retried, fatal."""
    return movies.fetch_outcomes(movie_pages(spark, folder))


def paged_source_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of each batch whose pages were all fetched; failed batches are written to a report."""
    run = run_folder(spark, "paged_source_records")
    records, failed = movies.complete_batch_records(movie_pages(spark, folder))
    failed.write.mode("overwrite").parquet(f"{run}/failed_batches")
    return records.select(*BATCH, "page", "pos", "record")


BRONZE_SCHEMA = "page int, pos int, record string, feed string, run_date date"


def land_bronze(records: DataFrame, path: str) -> DataFrame:
    """Land batch records unchanged as JSON Lines, one folder per batch, replacing that batch only."""
    ranged = records.select("page", "pos", "record", *BATCH).repartitionByRange(*BATCH, "page", "pos")
    files.land_json_lines(ranged, path, partition_by=BATCH)
    return files.read_json_lines(records.sparkSession, path, BRONZE_SCHEMA).select(*BATCH, "page", "pos", "record")


def movie_bronze_land(spark: SparkSession, folder: str) -> DataFrame:
    """Land the records of every complete batch as JSON Lines, one folder per batch; read back."""
    run = run_folder(spark, "movie_bronze_land")
    records, _ = movies.complete_batch_records(movie_pages(spark, folder))
    return land_bronze(records, f"{run}/bronze")


def movie_batch_union(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every fetched page with its arrival order in the batch, duplicates kept."""
    return movies.batch_records(movie_pages(spark, folder)).select(*BATCH, "seq", "page", "pos", "record")


# --- contract, gate and cleaning -----------------------------------------------------------------

def movie_contract_coerce(spark: SparkSession, folder: str) -> DataFrame:
    """The valid records of the movie contract as 14 typed columns, keyed by batch and arrival order."""
    return _valid(spark, folder).select(*BATCH, "seq", *MOVIE_COLUMNS)


def movie_quarantine_split(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects of the movie contract; valid rows and rejects are written as two outputs of one pass."""
    run = run_folder(spark, "movie_quarantine_split")
    checked = movie_contract(movies.batch_records(movie_pages(spark, folder))).drop("value")
    checked = write_state(checked, f"{run}/checked")
    valid, rejects = split_valid(checked)
    valid.select(*BATCH, "seq", *MOVIE_COLUMNS).write.parquet(f"{run}/valid")
    rejects.select(*BATCH, "seq", "record", "error_fields", "errors").write.parquet(f"{run}/rejects")
    return spark.read.parquet(f"{run}/rejects")


def movie_invalid_gate(spark: SparkSession, folder: str, max_invalid_share: float = 0.05) -> DataFrame:
    """Per batch: records, rejects, reject share, and whether the batch passes the gate."""
    return movies.invalid_gate(movie_contract(movies.batch_records(movie_pages(spark, folder))), max_invalid_share)


def movie_dedup_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first valid row per movie id in each batch, by arrival order."""
    return movies.dedup_first(_valid(spark, folder).select(*BATCH, "seq", *MOVIE_COLUMNS)).select(*BATCH, "id", "seq")


def movie_fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows with NULL titles and popularity filled in."""
    return movies.fill_defaults(_valid(spark, folder)).select(*BATCH, "seq", "title", "popularity")


def drop_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First rows per id that have both an id and a release date."""
    first = movies.dedup_first(_valid(spark, folder).select(*BATCH, "seq", *MOVIE_COLUMNS))
    return movies.drop_null_rows(first).select(*BATCH, "seq", "id", "release_date")


def popularity_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid row's popularity and its tier."""
    return _valid(spark, folder).select(*BATCH, "seq", "popularity", tier_of(F.col("popularity")).alias("popularity_tier"))


def rating_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid row's vote average and its bucket."""
    return _valid(spark, folder).select(*BATCH, "seq", "vote_average", bucket_of(F.col("vote_average")).alias("rating_bucket"))


def safe_parse_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's release-date text and the date it names, NULL when it names none."""
    recs = movies.batch_records(movie_pages(spark, folder))
    v = lax.field(F.col("value"), "release_date")
    text = F.when(~lax.is_null(v), lax.as_text(v))
    day = F.when(lax.is_string(v), parse_date(F.try_variant_get(v, "$", "string")))
    return recs.filter(v.isNotNull()).select(*BATCH, "seq", text.alias("release_text"), day.alias("release_date"))


def per_batch(df: DataFrame, path: str, order: list[str]) -> None:
    """Write one folder per batch, replacing only the batches present.

    Rows are range-partitioned on the batch and ``order`` first: each task then holds a few whole
    batches (few files per folder), while a batch holding most of the rows is split over many
    tasks by its ``order`` range instead of landing in one.
    """
    write_partitions(df.repartitionByRange(*BATCH, *order), path, BATCH)


def movie_silver_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows of every batch that passed; rejects quarantined and silver written per batch."""
    run = run_folder(spark, "movie_silver_clean")
    records, _ = movies.complete_batch_records(movie_pages(spark, folder))
    silver, rejects, gate = movies.silver_clean(records, materialize=lambda df: write_state(df, f"{run}/checked"))
    rejects.select(*BATCH, "seq", "record", "error_fields", "errors").write.parquet(f"{run}/quarantine")
    gate.write.mode("overwrite").parquet(f"{run}/gate")
    per_batch(silver, f"{run}/silver", ["id"])
    return spark.read.schema(silver.schema).parquet(f"{run}/silver").select(*BATCH, *MOVIE_COLUMNS)


def top_popular_movies(spark: SparkSession, folder: str, pages: int = 3, page_size: int = 20, run_date: date | None = None) -> DataFrame:
    """The first ``pages`` pages of eligible movies of one run date (default: the latest with silver rows)."""
    silver = silver_rows(spark, folder, run_date=run_date)
    if run_date is None:
        latest = silver.agg(F.max("run_date")).first()[0]
        silver = silver.filter(F.col("run_date") == F.lit(latest))
    return movies.top_popular(silver, pages, page_size)


# --- gold ------------------------------------------------------------------------------------

def collapse_batches(silver: DataFrame) -> DataFrame:
    """One row per id over all batches in (run_date, feed) order: title and date of the first batch, metrics of the last."""
    first = F.min(F.struct("run_date", "feed", "title", "release_date")).alias("_first")
    last = F.max(F.struct("run_date", "feed", "popularity", "vote_average", "vote_count")).alias("_last")
    agg = silver.groupBy("id").agg(first, last)
    return agg.select(
        "id", F.col("_first.title").alias("title"), F.col("_first.release_date").alias("release_date"),
        F.col("_last.popularity").alias("popularity"), F.col("_last.vote_average").alias("vote_average"),
        F.col("_last.vote_count").alias("vote_count"),
    )


def kept_gold(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Gold as the last run on ``target`` left it; before the first run, the table in ``folder``."""
    gold = files.current_snapshot(spark, f"{target}/movie_gold", GOLD)
    return files.ensure_table(spark, table_path(folder, "movie_gold"), GOLD) if gold is None else gold


def _run_batch(spark: SparkSession, folder: str, batch: tuple[str, date], label: str, target: str | None, build_models: bool) -> DataFrame:
    """Land, clean, gate, snapshot, upsert and (optionally) model one batch; returns the next gold table.

    Gold, the silver snapshot and the marts are kept in ``target``, where the next run finds them;
    gold starts from the table in ``folder``.  Without a target they go to this run's own folder.
    """
    run = run_folder(spark, label)
    kept = target.rstrip("/") if target else run
    gold = kept_gold(spark, folder, kept)
    pages = movie_pages(spark, folder, batch)
    records, failed = movies.complete_batch_records(pages)
    if failed.count() > 0 or pages.isEmpty():
        return gold
    land_bronze(records, f"{run}/bronze")
    silver, rejects, gate = movies.silver_clean(records, materialize=lambda df: write_state(df, f"{run}/checked"))
    rejects.select(*BATCH, "seq", "record", "error_fields", "errors").write.mode("overwrite").parquet(f"{run}/quarantine")
    verdict = gate.first()
    if verdict is None or not verdict["passed"]:
        return gold
    snapshot = replace_silver(silver, batch, f"{kept}/silver")
    next_gold = files.replace_snapshot(merge_upsert(gold, snapshot).select(*GOLD_COLUMNS), f"{kept}/movie_gold")
    if build_models:
        files.replace_snapshot(rebuild_changes(spark, f"{kept}/marts"), f"{kept}/mart_changes")
        built = build_marts(spark, spark.table("stg_movies_latest"), f"{kept}/marts")
        report = quality.run_tests(built)
        report.write.mode("overwrite").parquet(f"{run}/data_tests")
        quality.raise_on_errors(spark.read.parquet(f"{run}/data_tests"))
    return next_gold


def gold_merge_upsert(spark: SparkSession, folder: str, feed: str | None = None, run_date: date | None = None, target: str | None = None) -> DataFrame:
    """Upsert one batch's silver rows into the gold table kept in ``target``; a failed batch leaves gold unchanged."""
    batch = (feed, run_date) if feed and run_date else _latest_batch(spark, folder)
    return _run_batch(spark, folder, batch, "gold_merge_upsert", target, build_models=False)


def movie_medallion_run(spark: SparkSession, folder: str, feed: str | None = None, run_date: date | None = None, target: str | None = None) -> DataFrame:
    """One whole daily cycle for a batch, on the state kept in ``target``: land, clean, gate, snapshot, upsert gold, build marts, run data tests."""
    batch = (feed, run_date) if feed and run_date else _latest_batch(spark, folder)
    return _run_batch(spark, folder, batch, "movie_medallion_run", target, build_models=True)


def gold_history_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Gold after upserting every passing batch in (run_date, feed) order, computed in one pass.

    Folding the batches per id first (first title and date, last metrics) gives the same table as
    upserting them one by one, with one aggregate and one join instead of a loop of jobs.
    """
    run = run_folder(spark, "gold_history_replay")
    gold_path = table_path(folder, "movie_gold")
    gold = files.ensure_table(spark, gold_path, GOLD)
    source = write_state(collapse_batches(silver_rows(spark, folder)), f"{run}/collapsed")
    return write_state(merge_upsert(gold, source).select(*GOLD_COLUMNS), f"{run}/movie_gold", inputs=(gold_path,))


def years_months(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Months from each gold movie's release to ``as_of`` and the 'years/months' label."""
    gold = read_table(spark, folder, "movie_gold")
    n = months_between_calendar(F.col("release_date"), F.lit(as_of))
    return gold.select("id", n.alias("n"), label_years(n).alias("label"))


def year_month_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each gold movie's release date and its 'yyyy-MM' label."""
    return read_table(spark, folder, "movie_gold").select("id", "release_date", label_month(F.col("release_date")).alias("yr_mo"))


def external_table_register(spark: SparkSession, folder: str) -> DataFrame:
    """Register the gold Parquet files as the table ``movie_gold`` and return its rows."""
    return files.register_parquet_table(spark, "movie_gold", table_path(folder, "movie_gold"))


def ensure_gold_table(spark: SparkSession, folder: str) -> DataFrame:
    """The gold table's rows, creating it empty with the six columns when it does not exist."""
    return files.ensure_table(spark, table_path(folder, "movie_gold"), GOLD)


def publish_views(silver: DataFrame) -> None:
    """Let ``stg_movies_latest`` and the staging and enriched views show ``silver``."""
    silver.createOrReplaceTempView("stg_movies_latest")
    stg = models.stg_movies(silver)
    stg.createOrReplaceTempView("stg_movies")
    models.int_movies_enriched(stg).createOrReplaceTempView("int_movies_enriched")


def replace_silver(silver: DataFrame, batch: tuple[str, date], root: str) -> DataFrame:
    """Replace the silver snapshot under ``root`` with the rows of ``batch``; all views follow."""
    snapshot = files.replace_snapshot(silver.select(*MOVIE_COLUMNS), root)
    publish_views(snapshot.select(F.lit(batch[0]).alias("feed"), F.lit(batch[1]).alias("run_date"), *MOVIE_COLUMNS))
    return snapshot


def silver_snapshot_write(spark: SparkSession, folder: str, feed: str | None = None, run_date: date | None = None, target: str | None = None) -> DataFrame:
    """Replace the silver snapshot in ``target`` with one batch's rows; a failed or gated batch leaves it, and the views, as they are."""
    batch = (feed, run_date) if feed and run_date else _latest_batch(spark, folder)
    root = f"{target.rstrip('/') if target else run_folder(spark, 'silver_snapshot_write')}/silver"
    silver = silver_rows(spark, folder, batch).select(*MOVIE_COLUMNS)
    if silver.isEmpty():
        kept = files.current_snapshot(spark, root, silver.schema)
        return silver if kept is None else kept
    return replace_silver(silver, batch, root)


# --- models, marts and data tests -------------------------------------------------------------------

def build_marts(spark: SparkSession, silver: DataFrame, path: str) -> dict[str, DataFrame]:
    """Register staging and enriched as views over ``silver``; replace the two mart tables, kept under ``path``, in the catalog."""
    publish_views(silver)
    enriched = spark.table("int_movies_enriched")
    return {
        "stg_movies_latest": spark.table("stg_movies_latest"),
        "stg_movies": spark.table("stg_movies"),
        "int_movies_enriched": spark.table("int_movies_enriched"),
        "fct_movies": files.replace_snapshot(models.fct_movies(enriched), f"{path}/fct_movies", table="fct_movies"),
        "agg_movies_lang": files.replace_snapshot(models.agg_movies_lang(enriched), f"{path}/agg_movies_lang", table="agg_movies_lang"),
    }


def rebuild_changes(spark: SparkSession, path: str) -> DataFrame:
    """What a rebuild would change now: the fact mart as the views show it, against the one still stored under ``path``."""
    live = models.fct_movies(spark.table("int_movies_enriched"))
    stored = files.current_snapshot(spark, f"{path}/fct_movies", live.schema)
    stored = spark.createDataFrame([], live.schema) if stored is None else stored
    return row_changes(stored, live, ["id"], [c for c in live.columns if c not in (*BATCH, "id")])


def _written_silver(spark: SparkSession, folder: str, run: str) -> DataFrame:
    return write_state(silver_rows(spark, folder), f"{run}/silver")


def stg_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The staging model over every batch's silver rows."""
    return models.stg_movies(silver_rows(spark, folder))


def int_movies_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched model: staged rows with tier, bucket and years/months since release."""
    return models.int_movies_enriched(models.stg_movies(silver_rows(spark, folder)))


def fct_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The movie fact mart."""
    return models.fct_movies(int_movies_enriched(spark, folder))


def agg_movies_lang(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct movie mart."""
    return models.agg_movies_lang(int_movies_enriched(spark, folder))


def movie_marts_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the two views and rebuild the two mart tables from silver; returns the fact mart."""
    run = run_folder(spark, "movie_marts_build")
    built = build_marts(spark, _written_silver(spark, folder, run), f"{run}/marts")
    return built["fct_movies"]


def materialize_models(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the two views and the two mart tables; one row per model with its kind and row count."""
    run = run_folder(spark, "materialize_models")
    built = build_marts(spark, _written_silver(spark, folder, run), f"{run}/marts")
    published = ("stg_movies", "int_movies_enriched", "fct_movies", "agg_movies_lang")
    kinds = {m: "view" if spark.catalog.getTable(m).isTemporary else "table" for m in published}
    parts = [built[m].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(m).alias("model"), F.lit(k).alias("kind"), "row_count") for m, k in kinds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _models(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    run = run_folder(spark, "movie_models")
    return build_marts(spark, _written_silver(spark, folder, run), f"{run}/marts")


def movie_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    """The 17 declared tests per batch; the report is written, then error tests fail the run."""
    run = run_folder(spark, "movie_data_tests")
    report = quality.run_tests(build_marts(spark, _written_silver(spark, folder, run), f"{run}/marts"))
    report = write_state(report, f"{run}/data_tests")
    quality.raise_on_errors(report)
    return report


def test_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and not-null declaration: rows with a NULL in the column."""
    built = _models(spark, folder)
    tests = [t for t in quality.MOVIE_TESTS if t.test == "not_null"]
    return quality.run_tests(built, tests).select(*BATCH, "model", "column", "failures")


def test_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and unique declaration: ids that occur more than once, with their counts."""
    built = _models(spark, folder)
    parts = [
        quality.unique_offenders(built[t.model], t).select(*BATCH, F.lit(t.model).alias("model"), F.col(t.column).alias("id"), "occurrences")
        for t in quality.MOVIE_TESTS if t.test == "unique"
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and accepted-values declaration: values outside the list, with their counts."""
    built = _models(spark, folder)
    parts = [
        quality.accepted_offenders(built[t.model], t).select(
            *BATCH, F.lit(t.model).alias("model"), F.lit(t.column).alias("column"), F.col(t.column).cast("string").alias("value"), "occurrences"
        )
        for t in quality.MOVIE_TESTS if t.test == "accepted_values"
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def movie_pages_stream_land(spark: SparkSession, folder: str) -> DataFrame:
    """Land every record of every successful attempt from the page landing as a stream; read back."""
    run = run_folder(spark, "movie_pages_stream_land")
    run_movie_landing(spark, landing_glob(folder, "movie_pages"), f"{run}/out", f"{run}/checkpoint", 1)
    return read_output(spark, f"{run}/out", "records").select("fetch_id", *BATCH, "page", "pos", "record")
