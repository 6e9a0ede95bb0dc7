import json
from datetime import date

from tests.helpers import duck_rows, spark_rows
from tidewater.plans import listings as jobs
from tidewater.plans.oracles import sql
from tidewater.schemas import CALL_LIST_COLUMNS, LISTINGS_COLUMNS


def test_notes_sync_matches_sql(spark, folder):
    got = jobs.notes_sync(spark, folder, date(2024, 3, 31))
    cols, want = duck_rows(folder, sql("notes_sync"), ["home_listings", "listing_notes"])
    assert cols == LISTINGS_COLUMNS
    assert spark_rows(got, cols) == want


def test_current_call_list_matches_sql(spark, folder):
    got = jobs.current_call_list(spark, folder)
    cols, want = duck_rows(folder, sql("current_call_list"), ["home_listings"])
    assert cols == CALL_LIST_COLUMNS
    assert spark_rows(got, cols) == want


def test_chain_gaps_on_built_pages(spark):
    from datetime import datetime, timezone

    from tidewater.sources.pages import listing_chain_gaps
    from tidewater.streaming.pages import LISTING_PAGES

    def body(next_link):
        doc = {"value": [{"ListingKey": "k"}]}
        if next_link:
            doc["@odata.nextLink"] = next_link
        return json.dumps(doc)

    def t(hour):
        return datetime(2024, 1, 1, hour, tzinfo=timezone.utc)

    rows = [
        ("A", t(1), 200, body("B")), ("B", t(2), 500, "{}"), ("B", t(1), 429, "{}"),
        ("C", t(1), 200, body("D")), ("D", t(2), 200, body(None)),
        ("E", t(1), 200, body("F")), ("E", t(3), 200, body("F")),
    ]
    got = {tuple(r) for r in listing_chain_gaps(spark.createDataFrame(rows, LISTING_PAGES)).collect()}
    assert got == {("A", "B", 500), ("E", "F", None)}
