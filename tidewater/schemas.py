"""Declared schemas of the tables the jobs read and write.  Types are always declared, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 listing fields of the listing contract, in table order.
LISTING_FIELDS = [
    "CoListAgentDirectPhone", "CoListAgentFullName", "CoListOfficeName", "ListAgentDirectPhone",
    "MFR_CurrentPrice", "ListAgentEmail", "ListAgentFullName", "ListOfficeName", "ListPrice",
    "PostalCode", "CountyOrParish", "UnparsedAddress", "City",
]
LISTING_PRICE_FIELDS = ["MFR_CurrentPrice", "ListPrice"]
LISTING_TEXT_FIELDS = [f for f in LISTING_FIELDS if f not in LISTING_PRICE_FIELDS]

# The four hand-typed annotation cells of the call sheet.
ANNOTATIONS = ["EXCLUDE_FROM_CALLS", "ALREADY_CALLED", "SEND_EMAIL", "NOTES"]

PHONE = "ListAgentDirectPhone"
ADDRESS = "UnparsedAddress"

LISTING = T.StructType(
    [T.StructField(f, T.DoubleType() if f in LISTING_PRICE_FIELDS else T.StringType()) for f in LISTING_FIELDS]
)

# The listings table: the listing fields, the load stamp, then the annotations (18 columns).
LISTINGS_TABLE = T.StructType(
    LISTING.fields
    + [T.StructField("ingestion_ts", T.TimestampType())]
    + [T.StructField(a, T.StringType()) for a in ANNOTATIONS]
)
LISTINGS_COLUMNS = [f.name for f in LISTINGS_TABLE.fields]

# Call list as published: every listings column except the load stamp (17 columns).
CALL_LIST_COLUMNS = [c for c in LISTINGS_COLUMNS if c != "ingestion_ts"]
CALL_SHEET = T.StructType([T.StructField(c, T.StringType()) for c in CALL_LIST_COLUMNS])

NOTES_LOG = T.StructType(
    [T.StructField(PHONE, T.StringType()), T.StructField(ADDRESS, T.StringType())]
    + [T.StructField(a, T.StringType()) for a in ANNOTATIONS]
    + [T.StructField("ts_job", T.TimestampType())]
)
NOTES_COLUMNS = [f.name for f in NOTES_LOG.fields]

# The typed movie contract (silver), in declared order.
MOVIE = T.StructType([
    T.StructField("adult", T.BooleanType()),
    T.StructField("backdrop_path", T.StringType()),
    T.StructField("genre_ids", T.ArrayType(T.LongType())),
    T.StructField("id", T.LongType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("poster_path", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("title", T.StringType()),
    T.StructField("video", T.BooleanType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
])
MOVIE_COLUMNS = [f.name for f in MOVIE.fields]

GOLD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
])
GOLD_COLUMNS = [f.name for f in GOLD.fields]
GOLD_METRICS = ["popularity", "vote_average", "vote_count"]

BATCH = ["feed", "run_date"]

ERRORS = T.ArrayType(T.StructType([T.StructField("field", T.StringType()), T.StructField("code", T.StringType())]))

ALERT_FIELDS = ["message_id", "severity", "text_payload", "publish_time"]
