"""Movie jobs over many daily runs: the backfill of lasting tables, and reports on what the runs changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import models, movies, quality
from tidewater.operators.changes import row_changes
from tidewater.operators.contracts import movie_contract, split_valid
from tidewater.operators.merges import merge_upsert
from tidewater.plans.movies import build_marts, collapse_batches, kept_gold, land_bronze, movie_pages, per_batch, replace_silver, silver_rows
from tidewater.schemas import BATCH, GOLD_COLUMNS, MOVIE_COLUMNS
from tidewater.session import run_folder
from tidewater.sources import files
from tidewater.sources.tables import write_state


def gold_effects(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Per batch: ``silver_rows``, and the gold rows it ``updated`` and ``inserted`` when all batches are upserted in order.

    A batch inserts the ids that neither ``gold`` nor an earlier batch has.  So each id's first batch
    tells what every batch finds in gold, without upserting them one by one.
    """
    run = F.struct("run_date", "feed")
    first = silver.groupBy("id").agg(F.min(run).alias("_first"))
    stored = gold.groupBy("id").agg(F.count(F.lit(1)).alias("_stored"))
    rows = silver.select(*BATCH, "id").join(first.join(stored, "id", "left"), "id")
    new = F.col("_stored").isNull() & (F.col("_first") == run)
    found = F.when(new, 0).otherwise(F.coalesce("_stored", F.lit(1)))
    return rows.groupBy(*BATCH).agg(F.count(F.lit(1)).alias("silver_rows"), F.sum(found).alias("updated"), F.count_if(new).alias("inserted"))


def backfill_ledger(pages: DataFrame, gate: DataFrame, effects: DataFrame, gold_rows: int) -> DataFrame:
    """One row per run on file: its outcome, its records and rejects, and what it did to gold."""
    runs = movies.batch_status(pages).select(*BATCH, "complete").join(gate.select(*BATCH, "total", "invalid", "passed"), BATCH, "left").join(effects, BATCH, "left")
    outcome = F.when(~F.col("complete"), "fetch_failed").when(F.col("passed"), "done").otherwise("gate_failed")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    # One small row per run.
    so_far = F.sum(count("inserted")).over(Window.orderBy("run_date", "feed").rowsBetween(Window.unboundedPreceding, 0))
    return runs.select(
        *BATCH, outcome.alias("outcome"), count("total").alias("records"), count("invalid").alias("rejects"), count("silver_rows").alias("silver_rows"),
        count("updated").alias("updated"), count("inserted").alias("inserted"), (so_far + gold_rows).alias("gold_rows"),
    )


def quarantine_report(checked: DataFrame, gate: DataFrame) -> DataFrame:
    """Every rejected record of ``checked`` with where it stood, its raw text, its failing fields and its batch's counts."""
    _, rejects = split_valid(checked)
    counts = gate.select(*BATCH, F.col("total").alias("batch_records"), F.col("invalid").alias("batch_rejects"), F.col("passed").alias("gate_passed"))
    return rejects.join(counts, BATCH).select(*BATCH, "page", "pos", "record", "error_fields", "errors", "batch_records", "batch_rejects", "gate_passed")


def movie_quarantine_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every rejected record of every fetched batch, kept beside the silver snapshot in ``target``, whether or not the gate stopped the batch."""
    run = run_folder(spark, "movie_quarantine_report")
    records, _ = movies.complete_batch_records(movie_pages(spark, folder))
    checked = write_state(movie_contract(records).drop("value"), f"{run}/checked")
    report = quarantine_report(checked, movies.invalid_gate(checked))
    return files.replace_snapshot(report, f"{(target or run).rstrip('/')}/quarantine").drop("errors")


def mart_changes(enriched: DataFrame) -> DataFrame:
    """Per batch and id: how the fact mart of ``enriched`` differs from that of the feed's batch before.

    A mart keeps the batch before until its rebuild, while the views already show the new batch.
    """
    mart = models.fct_movies(enriched)
    batches = mart.select(*BATCH).distinct()
    follower = F.lead("run_date").over(Window.partitionBy("feed").orderBy("run_date"))
    stored = mart.join(batches.withColumn("_next", follower), BATCH).where("_next is not null").drop("run_date").withColumnRenamed("_next", "run_date")
    return row_changes(stored, mart, [*BATCH, "id"], [c for c in models.FCT_COLUMNS if c not in (*BATCH, "id")])


def mart_rebuild_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each rebuild of the fact mart changes: the views on a new batch against the mart still stored from the batch before."""
    silver = write_state(silver_rows(spark, folder), f"{run_folder(spark, 'mart_rebuild_changes')}/silver")
    return mart_changes(models.int_movies_enriched(models.stg_movies(silver)))


def label_periods(labelled: DataFrame, labels: list[str]) -> DataFrame:
    """The longest stretches of successive runs in which a movie of a feed kept all ``labels``.

    ``from_run`` is a stretch's first run, ``until_run`` the first run of the movie's next stretch (NULL for
    the last) and ``runs`` its number of rows.  Runs without the movie neither break nor lengthen a stretch.
    """
    movie = Window.partitionBy("feed", "id").orderBy("run_date")
    same = F.lag(F.struct(*labels)).over(movie).eqNullSafe(F.struct(*labels))
    starts = labelled.withColumn("_start", F.when(F.lag("run_date").over(movie).isNull() | ~same, 1).otherwise(0))
    stretches = starts.withColumn("_stretch", F.sum("_start").over(movie)).groupBy("feed", "id", "_stretch")
    periods = stretches.agg(F.min("run_date").alias("from_run"), *[F.first(c).alias(c) for c in labels], F.count(F.lit(1)).alias("runs"))
    until = F.lead("from_run").over(Window.partitionBy("feed", "id").orderBy("from_run"))
    return periods.select("feed", "id", "from_run", until.alias("until_run"), *labels, "runs")


def movie_tier_history(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which each movie held its popularity tier and rating bucket, which gold overwrites."""
    enriched = models.int_movies_enriched(models.stg_movies(silver_rows(spark, folder)))
    return label_periods(enriched.select(*BATCH, "id", "popularity_tier", "rating_bucket"), ["popularity_tier", "rating_bucket"])


def movie_summary_mart(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rebuild the summary mart kept in ``target``: movies per batch, language and genre, with subtotals."""
    fct = models.fct_movies(models.int_movies_enriched(models.stg_movies(silver_rows(spark, folder))))
    return files.replace_snapshot(models.summary_mart(fct), f"{(target or run_folder(spark, 'movie_summary_mart')).rstrip('/')}/movie_summary")


def movie_daily_backfill(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run the daily cycle for every run on file, in order, on the tables kept in ``target``; returns what each run did.

    The result and the tables are those of running the days one by one: failed runs leave silver,
    gold and marts alone, and the last good run is the silver snapshot and the marts.  But all runs are
    landed, validated and upserted together, so the number of Spark jobs doesn't grow with the days.
    ``target`` keeps the raw landing and the silver rows of every run, the quarantine, the data tests of
    every run, gold, the silver snapshot, the marts and the ledger ``runs``.
    """
    run = run_folder(spark, "movie_daily_backfill")
    kept = target.rstrip("/") if target else run
    gold = kept_gold(spark, folder, kept)
    pages = movie_pages(spark, folder)
    records, _ = movies.complete_batch_records(pages)
    land_bronze(records, f"{kept}/bronze")
    silver, _, gate = movies.silver_clean(records, materialize=lambda df: write_state(df, f"{run}/checked"))
    silver, gate = write_state(silver, f"{run}/silver"), write_state(gate, f"{run}/gate")
    files.replace_snapshot(quarantine_report(spark.read.parquet(f"{run}/checked"), gate), f"{kept}/quarantine")
    ledger = write_state(backfill_ledger(pages, gate, gold_effects(gold, silver), gold.count()), f"{run}/ledger")
    last = ledger.where("outcome = 'done'").orderBy(F.desc("run_date"), F.desc("feed")).first()
    if last is not None:
        per_batch(silver, f"{kept}/silver_runs", ["id"])
        files.replace_snapshot(merge_upsert(gold, collapse_batches(silver)).select(*GOLD_COLUMNS), f"{kept}/movie_gold")
        report = files.replace_snapshot(quality.run_tests(models.all_models(silver)), f"{kept}/data_tests")
        batch = last["feed"], last["run_date"]
        newest = silver.where((F.col("feed") == batch[0]) & (F.col("run_date") == F.lit(batch[1])))
        replace_silver(newest.select(*MOVIE_COLUMNS), batch, f"{kept}/silver")
        build_marts(spark, spark.table("stg_movies_latest"), f"{kept}/marts")
        quality.raise_on_errors(report)
    return files.replace_snapshot(ledger, f"{kept}/runs")
