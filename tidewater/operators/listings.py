"""Listing ingestion steps: the incremental window, validation with quarantine, and the count check."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import lax
from tidewater.operators.contracts import listing_contract, project_listing_defaults, split_valid
from tidewater.schemas import ANNOTATIONS, LISTING_FIELDS, LISTINGS_TABLE

# ISO-8601 date or date-time with optional fraction and zone; the zone is applied when parsing.
_ISO_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"


class ReconcileError(RuntimeError):
    """A day's listing counts do not reconcile, so nothing may be appended."""


def window_start(run_ts: datetime) -> datetime:
    """00:00 UTC of the day before the run's UTC date."""
    day = run_ts.astimezone(timezone.utc).date() - timedelta(days=1)
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def pending_window_filter(records: DataFrame, run_ts, system: str, status: str = "Pending", value: str = "value") -> DataFrame:
    """Records of one originating system and status, modified at or after 00:00 UTC of the day before the run.

    ``run_ts`` is a timestamp, or a Column giving each record's window start directly (as when
    many days are processed at once).  Both strings are compared exactly; the modification time
    is read as ISO-8601 with its offset applied.  Absent, null or unparseable fields drop the
    record.  There is no upper bound.
    """
    v = F.col(value)
    sys_v, status_v, mod_v = (lax.field(v, k) for k in ("OriginatingSystemName", "StandardStatus", "ModificationTimestamp"))
    mod_text = F.when(lax.is_string(mod_v), F.try_variant_get(mod_v, "$", "string"))
    modified = F.when(mod_text.rlike(_ISO_TS), mod_text.try_cast("timestamp"))
    keep = (
        lax.is_string(sys_v) & (F.try_variant_get(sys_v, "$", "string") == F.lit(system))
        & lax.is_string(status_v) & (F.try_variant_get(status_v, "$", "string") == F.lit(status))
        & F.coalesce(modified >= (run_ts if isinstance(run_ts, Column) else F.lit(window_start(run_ts))), F.lit(False))
    )
    return records.filter(keep)


def validate_listings(records: DataFrame, with_defaults: bool = True, value: str = "value") -> DataFrame:
    """Apply the defaults projection (optional) and the listing contract; adds typed columns and ``errors``."""
    df = records.withColumn("_checked", project_listing_defaults(F.col(value)) if with_defaults else F.col(value))
    return listing_contract(df, "_checked").drop("_checked")


def count_reconcile(checked: DataFrame, by: list[str]) -> DataFrame:
    """Per group: total records, valid, invalid, and passed (total = valid + invalid and valid > 0)."""
    valid = F.count_if(F.size("errors") == 0)
    invalid = F.count_if(F.size("errors") > 0)
    return (
        checked.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("total"), valid.alias("valid"), invalid.alias("invalid"))
        .withColumn("passed", (F.col("total") == F.col("valid") + F.col("invalid")) & (F.col("valid") > 0))
    )


def require_reconciled(checked: DataFrame, by: list[str]) -> None:
    """Raise :class:`ReconcileError` unless every group passes; an empty input fails too."""
    rows = count_reconcile(checked, by).collect()
    if not rows:
        raise ReconcileError("no listing records to append")
    bad = [r.asDict() for r in rows if not r["passed"]]
    if bad:
        raise ReconcileError(f"listing counts do not reconcile: {bad}")


def as_listings_rows(valid: DataFrame, ingestion_ts) -> DataFrame:
    """Valid typed listings cast to the 18-column listings schema, stamped, annotations NULL."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in LISTINGS_TABLE.fields if f.name in LISTING_FIELDS]
    stamp = ingestion_ts if not isinstance(ingestion_ts, (datetime, date)) else F.lit(ingestion_ts)
    return valid.select(*cols, stamp.cast("timestamp").alias("ingestion_ts"), *[F.lit(None).cast("string").alias(a) for a in ANNOTATIONS])


def quarantine(checked: DataFrame, keys: list[str]) -> DataFrame:
    """Rejects with their keys, raw record text, failing fields and reasons."""
    _, rejects = split_valid(checked)
    return rejects.select(*keys, "record", "error_fields", "errors")
