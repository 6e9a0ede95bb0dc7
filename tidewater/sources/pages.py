"""Landed feed pages: pick the landing of each page that counts and unnest its records.

Pages arrive as rows holding the HTTP status and the response body.  A page may be landed more
than once (retries, reruns); only one landing per page counts.  Records are unnested with their
0-based position, as JSON text that keeps the source key order, plus a VARIANT for typed checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import lax


def latest_landing(pages: DataFrame, keys: list[str], order: list[str], status: str = "http_status", ok: int = 200) -> DataFrame:
    """One row per page key: the successful landing greatest on ``order`` (then on the row itself).

    Aggregates with ``max(struct)`` so each task pre-reduces its share of a hot page before the shuffle.
    """
    others = [c for c in pages.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + others])).alias("_best")
    return (
        pages.filter(F.col(status) == ok)
        .groupBy(*keys)
        .agg(best)
        .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + others])
    )


def strict_json(body: Column, schema: str) -> Column:
    """``body`` parsed as exactly one JSON value of type ``schema``; NULL when anything follows the value.

    The text is parsed as the only element of an array, because the parser alone would stop
    after the first value and ignore the rest.
    """
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{schema}>", {"allowSingleQuotes": "false"})
    return F.when(F.size(parsed) == 1, parsed[0])


def json_array_elements(body: Column, key: str) -> Column:
    """Array of (text, value) for the elements of ``body[key]``; NULL when the body is not JSON or lacks it.

    Objects and arrays keep their source text (key order included); scalars are rendered from the
    parsed value, so a string element stays quoted.
    """
    texts = strict_json(body, f"struct<`{key}`: array<string>>")[key]
    values = strict_json(body, f"struct<`{key}`: array<variant>>")[key]
    values = F.coalesce(values, F.transform(texts, lambda t: F.try_parse_json(t)))
    zipped = F.arrays_zip(texts.alias("text"), values.alias("value"))
    return F.transform(
        zipped,
        lambda e: F.struct(
            F.when(lax.is_object(e["value"]) | lax.is_array(e["value"]), e["text"])
            .otherwise(F.coalesce(F.to_json(e["value"]), e["text"]))
            .alias("record"),
            e["value"].alias("value"),
        ),
    )


def unnest(pages: DataFrame, body: str, key: str, keep: list[str]) -> DataFrame:
    """One row per element of ``body[key]``: ``keep`` columns, ``pos`` (0-based), ``record`` text, ``value``."""
    return (
        pages.select(*keep, F.posexplode(json_array_elements(F.col(body), key)).alias("pos", "_e"))
        .select(*keep, F.col("pos").cast("int").alias("pos"), F.col("_e.record").alias("record"), F.col("_e.value").alias("value"))
    )


def listing_page_records(listing_pages: DataFrame, every_day: bool = False) -> DataFrame:
    """Records of every successfully landed listing page, once per page URL, or with ``every_day`` once per URL and day.

    The landing that counts is the latest ``fetched_at``, ties to the greatest body.  Columns:
    page_url, fetch_date (UTC date of the landing), fetched_at, pos, record, value.
    """
    landed = listing_pages.select("page_url", F.to_date("fetched_at").alias("fetch_date"), "fetched_at", "body", "http_status")
    latest = latest_landing(landed, ["page_url", "fetch_date"] if every_day else ["page_url"], ["fetched_at", "body"])
    return unnest(latest, "body", "value", ["page_url", "fetch_date", "fetched_at"])


def listing_chain_gaps(listing_pages: DataFrame) -> DataFrame:
    """Next-page links of successful landings that were never landed successfully themselves.

    Columns: from_url, missing_url, last_status (status of the latest landing attempt at the missing
    URL, NULL when it was never requested).  Anti and left joins on the URL, no per-chain walk.
    """
    ok = listing_pages.filter(F.col("http_status") == 200)
    link = strict_json(F.col("body"), "struct<`@odata.nextLink`: variant>")["@odata.nextLink"]
    link = F.when(lax.is_string(link), F.try_variant_get(link, "$", "string"))
    links = (
        ok.select(F.col("page_url").alias("from_url"), link.alias("missing_url"))
        .filter(F.col("missing_url").isNotNull())
        .distinct()
    )
    landed = ok.select(F.col("page_url").alias("missing_url")).distinct()
    missing = links.join(landed, "missing_url", "left_anti")
    last = (
        listing_pages.groupBy(F.col("page_url").alias("missing_url"))
        .agg(F.max(F.struct("fetched_at", "http_status")).alias("_last"))
        .select("missing_url", F.col("_last.http_status").alias("last_status"))
    )
    return missing.join(last, "missing_url", "left").select("from_url", "missing_url", F.col("last_status").cast("int"))
