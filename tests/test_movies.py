"""Movie batch cleaning, gate, dedup order and gold replay, on built pages and on the scale tables."""

import json
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidewater.operators import movies, quality
from tidewater.operators.merges import merge_upsert
from tidewater.plans import movies as jobs
from tidewater.schemas import GOLD_COLUMNS
from tidewater.streaming.pages import MOVIE_PAGES


def page_rows(feed, day, pages):
    rows = []
    for i, (page, results, status) in enumerate(pages):
        body = json.dumps({"page": page, "results": results}) if status == 200 else '{"status_message":"busy"}'
        rows.append((hash((feed, day, i)) & 0xFFFFFF, feed, day, page, 1, datetime(2024, 1, 1, 2, i, tzinfo=timezone.utc), status, None, body))
    return rows


def movie(i, **kw):
    return {"id": i, "title": f"t{i}", "release_date": "2020-01-01", "popularity": float(i), **kw}


def test_dedup_runs_before_undated_drop_and_gate(spark):
    day = date(2024, 1, 5)
    good = [movie(7, release_date=None), movie(7), movie(8)] + [movie(100 + i) for i in range(17)]
    pages = [(1, good, 200), (2, [movie(200 + i) for i in range(19)] + [{"id": "bad"}], 200), (3, [movie(300)], 200)]
    df = spark.createDataFrame(page_rows("f", day, pages), MOVIE_PAGES)
    records, failed = movies.complete_batch_records(df)
    assert failed.count() == 0
    silver, rejects, gate = movies.silver_clean(records)
    ids = {r["id"] for r in silver.collect()}
    assert 7 not in ids and 8 in ids and rejects.count() == 1
    g = gate.first()
    assert (g["total"], g["invalid"], g["passed"]) == (41, 1, True)


def test_gate_boundaries(spark):
    checked = spark.createDataFrame(
        [("a", date(2024, 1, 1), [] if i >= 1 else [("id", "x")]) for i in range(20)]
        + [("b", date(2024, 1, 1), [] if i >= 2 else [("id", "x")]) for i in range(20)],
        "feed string, run_date date, errors array<struct<field:string,code:string>>",
    )
    got = {r["feed"]: r["passed"] for r in movies.invalid_gate(checked).collect()}
    assert got == {"a": True, "b": False}


def test_missing_page_fails_batch_and_seq_has_no_gaps(spark):
    day = date(2024, 1, 6)
    pages = [(1, [movie(1), movie(2)], 200), (2, [], 429), (3, [movie(3)], 200)]
    df = spark.createDataFrame(page_rows("f", day, pages), MOVIE_PAGES)
    records, failed = movies.complete_batch_records(df)
    assert records.count() == 0 and failed.first()["missing_pages"] == [2]
    seqs = sorted((r["page"], r["pos"], r["seq"]) for r in movies.batch_records(df).collect())
    assert seqs == [(1, 0, 0), (1, 1, 1), (3, 0, 2)]


def test_history_replay_equals_sequential_upserts(spark, small):
    """The one-pass replay against upserting every batch in order, one at a time."""
    silver = jobs.silver_rows(spark, small)
    batches = [(r["run_date"], r["feed"]) for r in silver.select("run_date", "feed").distinct().orderBy("run_date", "feed").collect()]
    state = spark.read.parquet(f"{small}/movie_gold.parquet").select(*GOLD_COLUMNS)
    for run_date, feed in batches:
        batch = silver.filter((F.col("run_date") == run_date) & (F.col("feed") == feed)).select(*GOLD_COLUMNS)
        state = spark.createDataFrame(merge_upsert(state, batch).collect(), state.schema)
    want = sorted(tuple(r) for r in state.collect())
    got = sorted(tuple(r) for r in jobs.gold_history_replay(spark, small).collect())
    assert got == want


def test_top_popular_ranks(spark):
    silver = spark.createDataFrame(
        [(i, float(p), a, v) for i, p, a, v in [(1, 5, False, False), (2, 9, None, False), (3, 9, False, None), (4, 50, True, False), (2, 1, False, False)]],
        "id long, popularity double, adult boolean, video boolean",
    )
    got = [tuple(r) for r in movies.top_popular(silver, pages=2, page_size=1).collect()]
    assert got == [(1, 1, 2, 9.0), (2, 2, 3, 9.0)]


def test_bronze_landing_replaces_only_its_batches(spark, small):
    import tempfile

    records, _ = movies.complete_batch_records(jobs.movie_pages(spark, small))
    path = tempfile.mkdtemp(prefix="bronze-") + "/bronze"
    first = jobs.land_bronze(records, path).count()
    assert jobs.land_bronze(records, path).count() == first
    one = records.select("feed", "run_date").distinct().orderBy("run_date").first()
    only = records.filter((F.col("feed") == one["feed"]) & (F.col("run_date") == one["run_date"]))
    again = jobs.land_bronze(only.filter(F.col("pos") == 0), path)
    kept = again.filter((F.col("feed") != one["feed"]) | (F.col("run_date") != one["run_date"])).count()
    assert kept == first - only.count()
    assert again.count() == kept + only.filter(F.col("pos") == 0).count()


def test_top_popular_against_python(spark, folder):
    silver = [r.asDict() for r in jobs.silver_rows(spark, folder).collect()]
    latest = max(r["run_date"] for r in silver)
    best = {}
    for r in silver:
        if r["run_date"] == latest and r["adult"] is not True and r["video"] is not True:
            best[r["id"]] = max(best.get(r["id"], float("-inf")), r["popularity"])
    ranked = sorted(best.items(), key=lambda kv: (-kv[1], kv[0]))[:60]
    want = [(i + 1, i // 20 + 1, k, v) for i, (k, v) in enumerate(ranked)]
    got = [tuple(r) for r in jobs.top_popular_movies(spark, folder).orderBy("rank").collect()]
    assert got == want


def test_data_tests_against_python(spark, folder):
    from collections import Counter, defaultdict

    silver = [r.asDict() for r in jobs.silver_rows(spark, folder).collect()]
    batches = defaultdict(list)
    for r in silver:
        batches[(r["feed"], r["run_date"])].append(r)
    report = {(r["feed"], r["run_date"], r["model"], r["column"], r["test"]): r for r in jobs.movie_data_tests(spark, folder).collect()}
    langs = set("en fr es de ja ko zh it pt ru hi tr ar th sv nl pl da fi no".split())
    for (feed, day), rows in batches.items():
        ids = Counter(r["id"] for r in rows)
        dup = sum(1 for k, n in ids.items() if k is not None and n > 1)
        bad_lang = len({r["original_language"] for r in rows if r["original_language"] is not None and r["original_language"] not in langs})
        for model in ("stg_movies_latest", "stg_movies", "int_movies_enriched", "fct_movies"):
            assert report[(feed, day, model, "id", "unique")]["failures"] == dup
            assert report[(feed, day, model, "id", "not_null")]["failures"] == 0
        lang = report[(feed, day, "stg_movies", "original_language", "accepted_values")]
        assert lang["failures"] == bad_lang and lang["status"] == ("pass" if bad_lang == 0 else "warn")
        assert report[(feed, day, "stg_movies", "title", "not_null")]["failures"] == sum(r["title"] is None for r in rows)
    assert len(report) == 17 * len(batches)


def test_empty_batch_leaves_gold(spark):
    import tempfile

    from tidewater.schemas import GOLD

    work = tempfile.mkdtemp(prefix="empty-batch-")
    day = date(2024, 2, 2)
    spark.createDataFrame(page_rows("f", day, [(1, [], 200), (2, [], 200), (3, [], 200)]), MOVIE_PAGES).write.parquet(f"{work}/movie_pages.parquet")
    spark.createDataFrame([(1, "Kept", None, 1.0, 2.0, 3)], GOLD).write.parquet(f"{work}/movie_gold.parquet")
    got = [tuple(r) for r in jobs.movie_medallion_run(spark, work).collect()]
    assert got == [(1, "Kept", None, 1.0, 2.0, 3)]


def test_daily_runs_on_one_target(spark, small, tmp_path):
    """Two days kept in one target equal two upserts in order; a rerun changes nothing, and the views and marts follow."""
    silver = jobs.silver_rows(spark, small)
    days = [(r["feed"], r["run_date"]) for r in silver.select("feed", "run_date").distinct().orderBy("run_date", "feed").limit(2).collect()]
    expected = spark.read.parquet(f"{small}/movie_gold.parquet").select(*GOLD_COLUMNS)
    rows = lambda df: sorted(map(str, df.collect()))
    for feed, day in days:
        gold = jobs.movie_medallion_run(spark, small, feed, day, target=str(tmp_path))
        batch = silver.filter((F.col("feed") == feed) & (F.col("run_date") == day))
        expected = spark.createDataFrame(merge_upsert(expected, batch.select(*GOLD_COLUMNS)).collect(), expected.schema)
        assert rows(gold.select(*GOLD_COLUMNS)) == rows(expected)
        assert spark.table("fct_movies").count() == spark.table("stg_movies").count() == batch.count()
    assert not spark.catalog.getTable("fct_movies").isTemporary
    assert rows(jobs.gold_merge_upsert(spark, small, *days[1], target=str(tmp_path)).select(*GOLD_COLUMNS)) == rows(expected)


def test_staging_view_follows_a_new_snapshot(spark, tmp_path):
    day = date(2024, 1, 5)
    pages = [(p, [movie(20 * p + i) for i in range(p)], 200) for p in (1, 2, 3)]
    landed = page_rows("f", day, pages) + page_rows("g", day, pages[:2] + [(3, [], 200)]) + page_rows("h", day, [(p, [{"id": "bad"}], 200) for p in (1, 2, 3)])
    spark.createDataFrame(landed, MOVIE_PAGES).write.parquet(f"{tmp_path}/movie_pages.parquet")
    for feed, n in (("f", 6), ("g", 3), ("h", 3)):
        assert jobs.silver_snapshot_write(spark, str(tmp_path), feed, day, target=f"{tmp_path}/kept").count() == n
        assert spark.table("stg_movies").count() == spark.table("int_movies_enriched").count() == n


def test_data_tests_find_each_kind_of_failure(spark):
    """Made-up rows with a missing id, a repeated id and unknown languages, next to a clean batch."""
    day = date(2024, 1, 5)
    rows = [("f", day, 1, "en"), ("f", day, 1, "xx"), ("f", day, 1, "xx"), ("f", day, 2, "EN"), ("f", day, None, None), ("f", day, None, "fr"), ("g", day, 1, "en")]
    df = spark.createDataFrame(rows, "feed string, run_date date, id long, original_language string")
    tests = [quality.Test("m", "id", "not_null"), quality.Test("m", "id", "unique"), quality.Test("m", "original_language", "not_null"),
             quality.Test("m", "original_language", "accepted_values", "warn", ("en", "fr"))]
    found = {(r.feed, r.column, r.test): (r.failures, r.status) for r in quality.run_tests({"m": df}, tests).collect()}
    assert found == {
        ("f", "id", "not_null"): (2, "fail"), ("f", "id", "unique"): (1, "fail"),
        ("f", "original_language", "not_null"): (1, "fail"), ("f", "original_language", "accepted_values"): (2, "warn"),
        ("g", "id", "not_null"): (0, "pass"), ("g", "id", "unique"): (0, "pass"),
        ("g", "original_language", "not_null"): (0, "pass"), ("g", "original_language", "accepted_values"): (0, "pass"),
    }
    with pytest.raises(quality.DataTestFailure):
        quality.raise_on_errors(quality.run_tests({"m": df}, tests))


def test_top_popular_of_a_given_day(spark, folder):
    """The day's pages alone give what the latest day gives by default."""
    latest = jobs.silver_rows(spark, folder).agg(F.max("run_date")).first()[0]
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(jobs.top_popular_movies(spark, folder, run_date=latest)) == rows(jobs.top_popular_movies(spark, folder)) != []
