"""Reports over many movie runs against plain Python and against the runs done one by one."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from tests import reference_rules as ref
from tests.test_movies import movie, page_rows
from tidewater.operators.changes import row_changes
from tidewater.plans import movie_history as jobs
from tidewater.plans import movies
from tidewater.schemas import GOLD
from tidewater.sources import files
from tidewater.streaming.pages import MOVIE_PAGES


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Made-up runs of one feed: two good ones, one lacking a page, one with too many rejects, one empty, and a last good one."""
    work = tmp_path_factory.mktemp("runs")
    day = lambda d: date(2024, 1, d)
    good = lambda ids, **kw: [(1, [movie(i, **kw) for i in ids], 200), (2, [], 200), (3, [], 200)]
    pages = page_rows("f", day(1), good([1, 2, 3])) + page_rows("f", day(2), good([2, 3, 4], popularity=900.0))
    pages += page_rows("f", day(3), [(1, [movie(9)], 200), (2, [], 500), (3, [], 200)])
    pages += page_rows("f", day(4), [(1, [movie(10), {"id": "bad"}], 200), (2, ["text"], 200), (3, [], 200)])
    pages += page_rows("f", day(5), [(p, [], 200) for p in (1, 2, 3)]) + page_rows("f", day(6), good([4, 5]))
    spark.createDataFrame(pages, MOVIE_PAGES).write.parquet(f"{work}/movie_pages.parquet")
    spark.createDataFrame([(1, "Kept", None, 1.0, 2.0, 3), (7, "Other", None, 1.0, 2.0, 3)], GOLD).write.parquet(f"{work}/movie_gold.parquet")
    return str(work)


def test_backfill_ledger(spark, made_up, tmp_path):
    rows = jobs.movie_daily_backfill(spark, made_up, str(tmp_path)).orderBy("run_date").collect()
    assert [tuple(r)[2:] for r in rows] == [
        ("done", 3, 0, 3, 1, 2, 4), ("done", 3, 0, 3, 2, 1, 5), ("fetch_failed", 0, 0, 0, 0, 0, 5),
        ("gate_failed", 3, 2, 0, 0, 0, 5), ("gate_failed", 0, 0, 0, 0, 0, 5), ("done", 2, 0, 2, 1, 1, 6),
    ]
    assert {r["id"] for r in spark.table("fct_movies").collect()} == {r["id"] for r in spark.table("stg_movies").collect()} == {4, 5}
    again = jobs.movie_daily_backfill(spark, made_up, str(tmp_path)).collect()
    assert sum(r["inserted"] for r in again) == 0 and {r["gold_rows"] for r in again} == {6}


def test_backfill_equals_the_runs_one_by_one(spark, small, folder, tmp_path):
    ledger = jobs.movie_daily_backfill(spark, small, f"{tmp_path}/at_once").orderBy("run_date", "feed").collect()
    rows = lambda df: sorted(map(str, df.collect()))
    for r in ledger:
        gold = movies.movie_medallion_run(spark, small, r["feed"], r["run_date"], target=f"{tmp_path}/daily")
        assert gold.count() == r["gold_rows"]
    assert rows(movies.kept_gold(spark, small, f"{tmp_path}/at_once")) == rows(gold)
    ledger = jobs.movie_daily_backfill(spark, folder, f"{tmp_path}/larger").collect()
    kept = movies.kept_gold(spark, folder, f"{tmp_path}/larger")
    assert rows(kept) == rows(movies.gold_history_replay(spark, folder))
    assert max(r["gold_rows"] for r in ledger) == kept.count() and len({r["outcome"] for r in ledger}) > 1


def test_quarantine_report(spark, made_up, folder):
    found = jobs.movie_quarantine_report(spark, made_up).orderBy("page", "pos").collect()
    assert [(r["page"], r["pos"], r["error_fields"], r["batch_records"], r["batch_rejects"], r["gate_passed"]) for r in found] == [(1, 1, ["id"], 3, 2, False), (2, 0, [""], 3, 2, False)]
    wanted, totals = defaultdict(set), Counter()
    for r in movies.paged_source_records(spark, folder).collect():
        batch = r["feed"], r["run_date"]
        totals[batch] += 1
        _, failing = ref.movie(r["record"])
        if failing:
            wanted[batch].add((r["page"], r["pos"], tuple(failing)))
    got = defaultdict(set)
    for r in jobs.movie_quarantine_report(spark, folder).collect():
        batch = r["feed"], r["run_date"]
        got[batch].add((r["page"], r["pos"], tuple(r["error_fields"])))
        assert (r["batch_records"], r["batch_rejects"]) == (totals[batch], len(wanted[batch]))
        assert r["gate_passed"] == (20 * len(wanted[batch]) <= totals[batch])
    assert got == wanted


def test_row_changes_by_column(spark):
    nan = float("nan")
    schema = "k long, a double, b string, c array<long>, other string"
    old = [(1, nan, None, [1, None], "x"), (2, 1.0, "b", [1, 2], "x"), (3, None, "b", None, "x"), (4, 1.0, "b", [], "x")]
    new = [(1, nan, None, [1, None], "y"), (2, 2.0, "B", [2, 1], "y"), (3, nan, "b", [], "y"), (5, None, None, None, "y")]
    got = row_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["k"], ["c", "a", "b"]).collect()
    assert sorted(map(tuple, got)) == [(2, "changed", ["a", "b", "c"]), (3, "changed", ["a", "c"]), (4, "removed", []), (5, "added", [])]


def by_feed_and_day(df):
    runs = defaultdict(dict)
    for r in df.collect():
        runs[r["feed"], r["run_date"]][r["id"]] = r
    return runs


def test_mart_changes_against_python(spark, folder):
    marts = by_feed_and_day(movies.fct_movies(spark, folder))
    wanted = set()
    for feed, day in marts:
        old = marts.get(max((b for b in marts if b[0] == feed and b[1] < day), default=None), {})
        new = marts[feed, day]
        for i in old.keys() | new.keys():
            if i not in old or i not in new:
                wanted.add((feed, day, i, "removed" if i in old else "added", ()))
            elif names := tuple(sorted(c for c in new[i].asDict() if c != "run_date" and new[i][c] != old[i][c])):
                wanted.add((feed, day, i, "changed", names))
    got = [(r["feed"], r["run_date"], r["id"], r["change"], tuple(r["changed_columns"])) for r in jobs.mart_rebuild_changes(spark, folder).collect()]
    assert set(got) == wanted and len(got) == len(wanted) > 0


def test_tier_periods_against_python(spark, folder):
    seen = defaultdict(list)
    for r in movies.int_movies_enriched(spark, folder).collect():
        seen[r["feed"], r["id"]].append((r["run_date"], r["popularity_tier"], r["rating_bucket"]))
    wanted = []
    for key, rows in seen.items():
        stretches = []
        for day, *labels in sorted(rows, key=lambda r: r[0]):
            if stretches and stretches[-1][1] == labels:
                stretches[-1][2] += 1
            else:
                stretches.append([day, labels, 1])
        ends = [s[0] for s in stretches[1:]] + [None]
        wanted += [(*key, day, end, *labels, n) for (day, labels, n), end in zip(stretches, ends)]
    got = [tuple(r) for r in jobs.movie_tier_history(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(wanted, key=str) and any(r[3] for r in got)


def test_daily_run_reports_changes_before_the_rebuild(spark, made_up, tmp_path):
    for day, wanted in ((1, {1: "added", 2: "added", 3: "added"}), (2, {1: "removed", 2: "changed", 3: "changed", 4: "added"}), (3, None)):
        movies.movie_medallion_run(spark, made_up, "f", date(2024, 1, day), target=str(tmp_path))
        found = files.current_snapshot(spark, f"{tmp_path}/mart_changes", "id long, change string, changed_columns array<string>").collect()
        assert {r["id"]: r["change"] for r in found} == (wanted or last)
        last = wanted
    assert {tuple(r["changed_columns"]) for r in found if r["change"] == "changed"} == {("popularity", "popularity_tier")}


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_summary_mart_against_python(spark, request, scale):
    folder = request.getfixturevalue(scale)
    groups = defaultdict(list)
    for m in movies.fct_movies(spark, folder).collect():
        batch, lang = (m["feed"], m["run_date"]), m["original_language"]
        genres = {g for g in m["genre_ids"] or [] if g is not None}
        for key in [("all", None, None), ("language", lang, None), *[("genre", None, g) for g in genres], *[("language_genre", lang, g) for g in genres]]:
            groups[*batch, *key].append(m)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in jobs.movie_summary_mart(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        liked = [m["popularity"] for m in rows if m["popularity"] is not None]
        rated = [m for m in rows if m["vote_average"] is not None and m["vote_count"] is not None]
        weight = sum(m["vote_count"] for m in rated)
        rating = sum(m["vote_average"] * m["vote_count"] for m in rated) / weight if weight > 0 else None
        wanted = (len(rows), sum(liked) / len(liked) if liked else None, sum(m["vote_count"] or 0 for m in rows), rating)
        assert got[key] == pytest.approx(wanted)
