"""Typed contracts for raw JSON records, with quarantine of the rejects.

A record arrives as a VARIANT.  Every contract field is coerced by the lax rule of its type
(``tidewater.functions.lax``), which yields the typed value and an error code.  The codes are
gathered into one ``errors`` array, so valid rows and rejects are two filters of one pass and
together cover every input record exactly once.  No Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import lax
from tidewater.functions.text import strip_unicode
from tidewater.schemas import LISTING_FIELDS, LISTING_PRICE_FIELDS, MOVIE_COLUMNS

# Counties a listing may carry; '' also passes.
ALLOWED_COUNTIES = ["Seminole", "Orange"]

Rule = Callable[[Column], tuple[Column, Column]]


def _errors(checks: list[tuple[str, Column]]) -> Column:
    pairs = [F.when(code.isNotNull(), F.struct(F.lit(name).alias("field"), code.alias("code"))) for name, code in checks]
    return F.array_compact(F.array(*pairs))


def _not_object_errors() -> Column:
    return F.array(F.struct(F.lit("").alias("field"), F.lit("not_object").alias("code")))


_COMPILED: dict[str, tuple[list[Column], list[Column], list[Column], Column]] = {}


def _rule_columns(key: str | None, rules: dict[str, Rule]) -> tuple[list[Column], list[Column], list[Column], Column]:
    """(coerced values, error codes, typed outputs, errors array) of a rule set.

    The rules read only the staged helper columns, so for a named rule set the same Column
    objects serve every frame and are built once per process.
    """
    if key is None or key not in _COMPILED:
        values, typed, checks = [], [], []
        for i, (name, rule) in enumerate(rules.items()):
            values.append(rule(lax.Typed(F.col(f"_f_{i}"), F.col(f"_k_{i}")))[0].alias(f"_v_{i}"))
            err = rule(lax.Typed(F.col(f"_f_{i}"), F.col(f"_k_{i}"), coerced=F.col(f"_v_{i}")))[1]
            checks.append((name, err.alias(f"_e_{i}")))
            typed.append(F.when(F.col(f"_e_{i}").isNull(), F.col(f"_v_{i}")).alias(name))
        errors = F.when(F.col("_is_object"), _errors([(n, F.col(f"_e_{i}")) for i, (n, _) in enumerate(checks)]))
        errors = errors.otherwise(_not_object_errors()).alias("errors")
        built = (values, [e for _, e in checks], typed, errors)
        if key is None:
            return built
        _COMPILED[key] = built
    return _COMPILED[key]


def apply_contract(df: DataFrame, value: str, rules: dict[str, Rule], key: str | None = None) -> DataFrame:
    """Add one typed column per rule and an ``errors`` array; a value that is not an object fails as ''."""
    v = F.col(value)
    # First project each field's variant and its schema string once; the rules then only read
    # those columns, which keeps the generated code small and the schema computed once per field.
    staged = df.select(
        "*",
        lax.is_object(v).alias("_is_object"),
        *[lax.field(v, name).alias(f"_f_{i}") for i, name in enumerate(rules)],
    )
    staged = staged.select("*", *[F.schema_of_variant(F.col(f"_f_{i}")).alias(f"_k_{i}") for i in range(len(rules))])
    helpers = ["_is_object"] + [f"_f_{i}" for i in range(len(rules))] + [f"_k_{i}" for i in range(len(rules))]
    staged = lax.compute_once(staged, helpers)
    values, codes, typed, errors = _rule_columns(key, rules)
    # Coerced values, then error codes, each computed once; the output keeps a value only
    # where its field has no error.
    staged = lax.compute_once(staged.select("*", *values), [f"_v_{i}" for i in range(len(rules))])
    staged = lax.compute_once(staged.select("*", *codes), [f"_e_{i}" for i in range(len(rules))])
    return staged.select(*df.columns, *typed, errors)


def error_fields(errors: Column) -> Column:
    """Sorted distinct field names of an errors array."""
    return F.array_sort(F.array_distinct(F.transform(errors, lambda e: e["field"])))


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejects) of a checked frame; both come from the same plan, so one pass can feed both."""
    ok = F.size("errors") == 0
    return checked.filter(ok), checked.filter(~ok).withColumn("error_fields", error_fields(F.col("errors")))


# --- movies ---------------------------------------------------------------------------------

def movie_rules() -> dict[str, Rule]:
    """The movie contract: id required; every other field optional and lax."""
    rules: dict[str, Rule] = {
        "adult": lax.coerce_bool,
        "backdrop_path": lax.coerce_string,
        "genre_ids": lax.coerce_long_array,
        "id": lambda v: lax.coerce_long(v, nullable=False, required=True),
        "original_language": lax.coerce_string,
        "original_title": lax.coerce_string,
        "overview": lax.coerce_string,
        "popularity": lax.coerce_double,
        "poster_path": lax.coerce_string,
        "release_date": lax.coerce_date,
        "title": lax.coerce_string,
        "video": lax.coerce_bool,
        "vote_average": lax.coerce_double,
        "vote_count": lax.coerce_long,
    }
    assert list(rules) == MOVIE_COLUMNS
    return rules


def movie_contract(records: DataFrame, value: str = "value") -> DataFrame:
    """Records with the 14 typed movie columns and ``errors``; unknown fields are dropped."""
    return apply_contract(records, value, movie_rules(), key="movie")


# --- listings -------------------------------------------------------------------------------

def county_rule(v: Column) -> tuple[Column, Column]:
    """County: absent passes as NULL, '' passes, other text is stripped and must be an allowed county."""
    text = F.try_variant_get(lax.raw(v), "$", "string")
    stripped = strip_unicode(text)
    allowed = stripped.isin(ALLOWED_COUNTIES)
    value = F.when(lax.is_string(v) & (text == ""), F.lit("")).when(lax.is_string(v) & allowed, stripped)
    error = (
        F.when(lax.raw(v).isNull(), F.lit(None))
        .when(lax.is_null(v), F.lit(lax.NULL))
        .when(~lax.is_string(v), F.lit(lax.TYPE))
        .when(lax._staged(v, value).isNull(), F.lit("not_allowed"))
    )
    return value, error


def listing_rules() -> dict[str, Rule]:
    """The 13-field listing contract: all optional; text must be JSON text, prices lax doubles."""
    rules: dict[str, Rule] = {}
    for name in LISTING_FIELDS:
        if name in LISTING_PRICE_FIELDS:
            rules[name] = lax.coerce_double
        elif name == "CountyOrParish":
            rules[name] = county_rule
        else:
            rules[name] = lax.coerce_string
    return rules


def listing_contract(records: DataFrame, value: str = "value") -> DataFrame:
    """Records with the 13 typed listing columns and ``errors``."""
    return apply_contract(records, value, listing_rules(), key="listing")


def county_allowlist(records: DataFrame, value: str = "value") -> DataFrame:
    """The county rule alone: county_raw (JSON text, NULL when absent), county, valid."""
    v = lax.field(F.col(value), "CountyOrParish")
    county, error = county_rule(v)
    return records.select("*", F.to_json(v).alias("county_raw"), F.when(error.isNull(), county).alias("county"), error.isNull().alias("valid"))


def project_listing_defaults(value: Column) -> Column:
    """The 13 contract fields as a VARIANT object: present keys keep their raw value (explicit null
    included), absent text becomes "" and absent prices null; other keys are dropped.  A value that
    is not an object is returned unchanged, so the contract still rejects it."""
    fields = []
    for name in LISTING_FIELDS:
        default = F.parse_json(F.lit("null")) if name in LISTING_PRICE_FIELDS else F.parse_json(F.lit('""'))
        fields.append(F.coalesce(lax.field(value, name), default).alias(name))
    return F.when(lax.is_object(value), F.parse_json(F.to_json(F.struct(*fields)))).otherwise(value)
