"""The Spark jobs against plain-Python statements of the same rules, row by row, on the given tables."""

import json

import pytest

from tests import reference_rules as ref
from tidewater.plans import listings, movies


@pytest.mark.parametrize("scale", ["folder", "odd"])
def test_movie_contract_row_by_row(spark, request, scale):
    folder = request.getfixturevalue(scale)
    union = {(r["feed"], r["run_date"], r["seq"]): r["record"] for r in movies.movie_batch_union(spark, folder).collect()}
    valid = {(r["feed"], r["run_date"], r["seq"]): r for r in movies.movie_contract_coerce(spark, folder).collect()}
    rejects = {(r["feed"], r["run_date"], r["seq"]): r for r in movies.movie_quarantine_split(spark, folder).collect()}
    assert set(valid) | set(rejects) == set(union) and not set(valid) & set(rejects)
    for key, record in union.items():
        typed, bad = ref.movie(record)
        if typed is None:
            assert key in rejects and rejects[key]["error_fields"] == bad, (record, rejects.get(key))
        else:
            assert key in valid, (record, rejects.get(key))
            row = valid[key]
            for name, value in typed.items():
                assert row[name] == value, (name, record)


@pytest.mark.parametrize("scale", ["folder", "odd"])
def test_listing_contract_row_by_row(spark, request, scale):
    folder = request.getfixturevalue(scale)
    records = {(r["page_url"], r["pos"]): r["record"] for r in listings.listing_page_unnest(spark, folder).collect()}
    valid = {(r["page_url"], r["pos"]): r for r in listings.listing_contract_coerce(spark, folder).collect()}
    rejects = {(r["page_url"], r["pos"]): r for r in listings.listing_quarantine_split(spark, folder).collect()}
    assert set(valid) | set(rejects) == set(records) and not set(valid) & set(rejects)
    for key, record in records.items():
        typed, bad = ref.listing(record)
        if typed is None:
            assert rejects[key]["error_fields"] == bad, record
        else:
            assert all(valid[key][n] == v for n, v in typed.items()), record


@pytest.mark.parametrize("scale", ["folder", "odd"])
def test_pending_window_row_by_row(spark, request, scale):
    import datetime as dt

    folder = request.getfixturevalue(scale)
    start = dt.datetime(2024, 3, 30, tzinfo=dt.timezone.utc)
    want = set()
    for r in listings.listing_page_unnest(spark, folder).collect():
        try:
            rec = json.loads(r["record"])
        except ValueError:
            continue
        if not isinstance(rec, dict):
            continue
        if rec.get("OriginatingSystemName") != "gulfcoast" or rec.get("StandardStatus") != "Pending":
            continue
        ts = rec.get("ModificationTimestamp")
        if not isinstance(ts, str):
            continue
        try:
            when = dt.datetime.fromisoformat(ts)
        except ValueError:
            continue
        if when.tzinfo is None:
            when = when.replace(tzinfo=dt.timezone.utc)
        if when >= start:
            want.add((r["page_url"], r["pos"]))
    got = {(r["page_url"], r["pos"]) for r in listings.pending_window(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["folder", "odd"])
def test_silver_clean_against_python(spark, request, scale):
    from collections import defaultdict

    folder = request.getfixturevalue(scale)
    batches = defaultdict(list)
    for r in movies.paged_source_records(spark, folder).collect():
        batches[(r["feed"], r["run_date"])].append((r["page"], r["pos"], r["record"]))
    want = set()
    for (feed, day), recs in batches.items():
        typed = [ref.movie(text)[0] for _, _, text in sorted(recs)]
        invalid = sum(t is None for t in typed)
        if not typed or invalid > 0.05 * len(typed):
            continue
        seen = set()
        for t in typed:
            if t is None or t["id"] in seen:
                continue
            seen.add(t["id"])
            if t["release_date"] is None:
                continue
            title = "Unknown Title" if t["title"] is None else t["title"]
            popularity = 0.0 if t["popularity"] is None else t["popularity"]
            want.add((feed, day, t["id"], title, popularity, t["release_date"], t["vote_count"]))
    got = {(r["feed"], r["run_date"], r["id"], r["title"], r["popularity"], r["release_date"], r["vote_count"])
           for r in movies.movie_silver_clean(spark, folder).collect()}
    assert got == want


def test_ingest_append_against_python(spark, folder):
    import datetime as dt

    day = dt.date(2024, 3, 31)
    start = dt.datetime(2024, 3, 30, tzinfo=dt.timezone.utc)
    want = []
    for r in listings.listing_page_unnest(spark, folder).collect():
        if r["fetch_date"] != day:
            continue
        rec = json.loads(r["record"])
        if not isinstance(rec, dict) or rec.get("OriginatingSystemName") != "gulfcoast" or rec.get("StandardStatus") != "Pending":
            continue
        when = dt.datetime.fromisoformat(rec["ModificationTimestamp"]) if isinstance(rec.get("ModificationTimestamp"), str) else None
        if when is None or (when if when.tzinfo else when.replace(tzinfo=dt.timezone.utc)) < start:
            continue
        projected = {k: rec.get(k, None if k in ref.PRICES else "") for k in ref.LISTING_FIELDS}
        typed, _ = ref.listing(json.dumps(projected))
        if typed is not None:
            want.append(tuple(typed[k] for k in ref.LISTING_FIELDS))
    base = spark.read.parquet(f"{folder}/home_listings.parquet").count()
    out = listings.listing_ingest_append(spark, folder)
    assert out.count() == base + len(want)
    stamp = dt.datetime(2024, 3, 31, 7, 0)
    appended = out.filter(out.ingestion_ts == stamp).select(*ref.LISTING_FIELDS).collect()
    assert sorted(map(tuple, appended), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", ["folder", "odd"])
def test_listing_stream_against_python(spark, request, scale):
    folder = request.getfixturevalue(scale)
    want = []
    for r in spark.read.parquet(f"{folder}/listing_pages.parquet").filter("http_status = 200").collect():
        try:
            elems = json.loads(r["body"]).get("value")
        except (TypeError, ValueError, AttributeError):
            continue
        if not isinstance(elems, list):
            continue
        for pos, rec in enumerate(elems):
            if isinstance(rec, dict):
                rec = {k: rec.get(k, None if k in ref.PRICES else "") for k in ref.LISTING_FIELDS}
            typed, _ = ref.listing(json.dumps(rec))
            if typed is not None:
                want.append((r["fetched_at"], pos, *[typed[k] for k in ref.LISTING_FIELDS]))
    got = [(r["fetched_at"], r["pos"], *[r[k] for k in ref.LISTING_FIELDS]) for r in listings.listing_ingest_stream(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", ["folder", "odd"])
def test_listing_small_jobs_against_python(spark, request, scale):
    from collections import Counter

    folder = request.getfixturevalue(scale)
    records = listings.listing_page_unnest(spark, folder).collect()
    counts = Counter()
    county, projected = {}, {}
    for r in records:
        typed, _ = ref.listing(r["record"])
        counts[(r["fetch_date"], typed is not None)] += 1
        rec = json.loads(r["record"])
        if isinstance(rec, dict):
            raw = rec.get("CountyOrParish", ref.ABSENT)
            ok, value = ref.county(raw)
            county[(r["page_url"], r["pos"])] = (None if raw is ref.ABSENT else raw, value if ok else None, ok)
            projected[(r["page_url"], r["pos"])] = {k: rec.get(k, None if k in ref.PRICES else "") for k in ref.LISTING_FIELDS}
    for r in listings.listing_count_reconcile(spark, folder).collect():
        valid, invalid = counts[(r["fetch_date"], True)], counts[(r["fetch_date"], False)]
        assert (r["total"], r["valid"], r["invalid"]) == (valid + invalid, valid, invalid)
        assert r["passed"] == (valid > 0)
    for r in listings.county_allowlist(spark, folder).collect():
        key = (r["page_url"], r["pos"])
        if key in county:
            raw, value, ok = county[key]
            assert (None if r["county_raw"] is None else json.loads(r["county_raw"]), r["county"], r["valid"]) == (raw, value, ok)
    for r in listings.listing_project_defaults(spark, folder).collect():
        key = (r["page_url"], r["pos"])
        if key in projected:
            assert json.loads(r["projected"]) == projected[key]


@pytest.mark.parametrize("scale", ["folder", "odd"])
def test_movie_small_jobs_against_python(spark, request, scale):
    import datetime as dt
    import re
    from collections import defaultdict

    folder = request.getfixturevalue(scale)
    union = movies.movie_batch_union(spark, folder).collect()
    per_batch = defaultdict(lambda: [0, 0])
    first = {}
    dates = {}
    for r in sorted(union, key=lambda r: (r["feed"], r["run_date"], r["seq"])):
        typed, _ = ref.movie(r["record"])
        b = (r["feed"], r["run_date"])
        per_batch[b][0] += 1
        per_batch[b][1] += typed is None
        if typed is not None and (b, typed["id"]) not in first:
            first[(b, typed["id"])] = r["seq"]
        rec = json.loads(r["record"])
        if isinstance(rec, dict) and "release_date" in rec:
            v = rec["release_date"]
            day = None
            if isinstance(v, str) and re.match(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", v):
                y, m, d = map(int, v.split("-"))
                try:
                    day = dt.date(y, m, d)
                except ValueError:
                    day = None
            dates[(b, r["seq"])] = day
    for r in movies.movie_invalid_gate(spark, folder).collect():
        total, invalid = per_batch[(r["feed"], r["run_date"])]
        assert (r["total"], r["invalid"], r["passed"]) == (total, invalid, total > 0 and invalid <= 0.05 * total)
    got = {((r["feed"], r["run_date"]), r["id"]): r["seq"] for r in movies.movie_dedup_first(spark, folder).collect()}
    assert got == first
    got_dates = {((r["feed"], r["run_date"]), r["seq"]): r["release_date"] for r in movies.safe_parse_date(spark, folder).collect()}
    assert got_dates == dates


def test_models_against_python(spark, folder):
    import math

    def tier(p):
        return "low" if p is None or math.isnan(p) else ("high" if p >= 100 else "medium" if p >= 20 else "low")

    def bucket(v):
        return "low_rated" if v is None or math.isnan(v) else ("well_rated" if v >= 7 else "average" if v >= 5 else "low_rated")

    def yrs(d, as_of):
        if d is None:
            return None
        n = (as_of.year - d.year) * 12 + as_of.month - d.month
        return f"{math.floor(n / 12)}/{int(math.fmod(n, 12))}"

    silver = [r.asDict() for r in movies.silver_rows(spark, folder).collect()]
    want = {}
    for r in silver:
        want[(r["feed"], r["run_date"], r["id"])] = (
            r["title"], r["release_date"], None if r["release_date"] is None else r["release_date"].strftime("%Y-%m"),
            tier(r["popularity"]), bucket(r["vote_average"]), yrs(r["release_date"], r["run_date"]),
        )
    got = {
        (r["feed"], r["run_date"], r["id"]): (r["title"], r["release_date"], r["yr_mo"], r["popularity_tier"], r["rating_bucket"], r["yr_mos_release"])
        for r in movies.int_movies_enriched(spark, folder).collect()
    }
    assert got == want
    fct = movies.fct_movies(spark, folder)
    assert "overview" not in fct.columns and fct.count() == len(want)
    agg = movies.agg_movies_lang(spark, folder).collect()
    assert len(agg) == len({(k, v[0], v[3], v[4], v[5]) for k, v in want.items()})


def test_gold_upsert_against_python(spark, folder):
    silver = [r.asDict() for r in movies.silver_rows(spark, folder).collect()]
    feed, day = max({(r["feed"], r["run_date"]) for r in silver}, key=lambda b: (b[1], b[0]))
    source = {r["id"]: r for r in silver if (r["feed"], r["run_date"]) == (feed, day)}
    target = [r.asDict() for r in spark.read.parquet(f"{folder}/movie_gold.parquet").collect()]
    cols = ["id", "title", "release_date", "popularity", "vote_average", "vote_count"]
    want = []
    for t in target:
        s = source.get(t["id"])
        row = dict(t)
        if s is not None:
            row.update({k: s[k] for k in ("popularity", "vote_average", "vote_count")})
        want.append(tuple(row[c] for c in cols))
    present = {t["id"] for t in target}
    want += [tuple(s[c] for c in cols) for i, s in source.items() if i not in present]
    got = [tuple(r[c] for c in cols) for r in movies.gold_merge_upsert(spark, folder, feed, day).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
