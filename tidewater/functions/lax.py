"""Lax coercion of JSON values held as VARIANT, one rule per target type.

Each ``coerce_*`` returns ``(value, error)``: the typed value, and NULL when the input is
acceptable or a short reason code when it is not.  A SQL NULL input means the key was absent;
a VARIANT null means an explicit JSON null.  Types are checked on the variant itself, never by
casting text, because Spark casts are looser than the contracts ('1d' -> 1.0, 5.5 -> 5).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# numeric text: optional sign, digits with optional fraction, optional exponent, optional edge blanks
_FLOAT_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# decimal integer text
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# accepted boolean words, any case
TRUE_WORDS = ["true", "t", "yes", "y", "on", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "off", "0"]
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

MISSING = "missing"
NULL = "null"
TYPE = "type"
PARSE = "parse"
RANGE = "range"


def field(record: Column, name: str) -> Column:
    """The value of key ``name`` of a VARIANT object as VARIANT; SQL NULL when absent."""
    return F.try_variant_get(record, f"$['{name}']", "variant")


class Typed:
    """A variant value with its schema string (computed once) and, optionally, its already coerced value.

    When ``coerced`` is given, a rule's error expression reads it instead of repeating the
    coercion, which keeps generated code small.
    """

    def __init__(self, value: Column, schema: Column | None = None, coerced: Column | None = None):
        self.value = value
        self.schema = schema if schema is not None else F.schema_of_variant(value)
        self.coerced = coerced


def _staged(v, value: Column) -> Column:
    return v.coerced if isinstance(v, Typed) and v.coerced is not None else value


def kind(v) -> Column:
    """Schema of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return v.schema if isinstance(v, Typed) else F.schema_of_variant(v)


def raw(v) -> Column:
    return v.value if isinstance(v, Typed) else v


def is_null(v) -> Column:
    return F.coalesce(kind(v) == "VOID", F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == "STRING", F.lit(False))


# Casting a variant to a one-field struct succeeds exactly for objects and only reads one key,
# so it tests "is an object" without rendering the value's whole schema.
_OBJECT_PROBE = "struct<`__object_probe__`: variant>"


def is_object(v) -> Column:
    if isinstance(v, Typed):
        return F.coalesce(v.schema.startswith("OBJECT"), F.lit(False))
    return F.try_variant_get(v, "$", _OBJECT_PROBE).isNotNull()


def is_array(v) -> Column:
    if isinstance(v, Typed):
        return F.coalesce(v.schema.startswith("ARRAY"), F.lit(False))
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def is_nonempty_object(v: Column) -> Column:
    return F.coalesce(F.size(F.try_variant_get(v, "$", "map<string,variant>")) > 0, F.lit(False))


def compute_once(df, columns: list[str]):
    """Return ``df`` with ``columns`` computed exactly once per row.

    The columns are passed through a one-row ``inline``: Catalyst does not push later filters or
    projections below a generator, so expensive values (a parsed JSON document, a schema string)
    are not copied into every expression that reads them.
    """
    keep = [c for c in df.columns if c not in columns]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c) for c in columns]))))


def is_bool(v: Column) -> Column:
    return F.coalesce(kind(v) == "BOOLEAN", F.lit(False))


def _is_integral(v: Column) -> Column:
    return F.coalesce(kind(v).rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"), F.lit(False))


def _is_number(v: Column) -> Column:
    return F.coalesce(kind(v).rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL.*|FLOAT|DOUBLE)$"), F.lit(False))


def as_text(v: Column) -> Column:
    """A string value as its text; other values as their JSON text; absent stays NULL."""
    return F.when(is_string(v), F.try_variant_get(raw(v), "$", "string")).otherwise(F.to_json(raw(v)))


def _result(value: Column, error: Column) -> tuple[Column, Column]:
    """(coerced value, error code); callers keep the value only where the error is NULL."""
    return value, error


def coerce_string(v: Column, nullable: bool = True, required: bool = False) -> tuple[Column, Column]:
    """JSON strings only; numbers, booleans and containers are rejected."""
    error = (
        F.when(raw(v).isNull(), F.lit(MISSING) if required else F.lit(None))
        .when(is_null(v), F.lit(None) if nullable else F.lit(NULL))
        .when(~is_string(v), F.lit(TYPE))
    )
    return _result(F.try_variant_get(raw(v), "$", "string"), error)


def coerce_long(v: Column, nullable: bool = True, required: bool = False) -> tuple[Column, Column]:
    """Integers, numbers with zero fraction, decimal integer text and booleans; 5.5 and other text fail."""
    text = F.try_variant_get(raw(v), "$", "string")
    dbl = F.try_variant_get(raw(v), "$", "double")
    from_double = F.when(
        (dbl == F.floor(dbl)) & (F.abs(dbl) < F.lit(9.2e18)), dbl.cast("long")
    )
    value = (
        F.when(is_bool(v), F.when(F.try_variant_get(raw(v), "$", "boolean"), F.lit(1)).otherwise(F.lit(0)).cast("long"))
        .when(_is_integral(v), F.try_variant_get(raw(v), "$", "long"))
        .when(_is_number(v), from_double)
        .when(is_string(v) & text.rlike(_INT_TEXT), F.trim(text).try_cast("long"))
    )
    error = (
        F.when(raw(v).isNull(), F.lit(MISSING) if required else F.lit(None))
        .when(is_null(v), F.lit(None) if nullable else F.lit(NULL))
        .when(~(is_bool(v) | _is_number(v) | is_string(v)), F.lit(TYPE))
        .when(_staged(v, value).isNull(), F.lit(PARSE))
    )
    return _result(value, error)


def coerce_double(v: Column, nullable: bool = True) -> tuple[Column, Column]:
    """Numbers, numeric text and booleans; '' and other text fail."""
    text = F.try_variant_get(raw(v), "$", "string")
    value = (
        F.when(is_bool(v), F.when(F.try_variant_get(raw(v), "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(_is_number(v), F.try_variant_get(raw(v), "$", "double"))
        .when(is_string(v) & text.rlike(_FLOAT_TEXT), F.trim(text).try_cast("double"))
    )
    error = (
        F.when(raw(v).isNull(), F.lit(None))
        .when(is_null(v), F.lit(None) if nullable else F.lit(NULL))
        .when(~(is_bool(v) | _is_number(v) | is_string(v)), F.lit(TYPE))
        .when(_staged(v, value).isNull(), F.lit(PARSE))
    )
    return _result(value, error)


def coerce_bool(v: Column, nullable: bool = True) -> tuple[Column, Column]:
    """Booleans, the numbers 0 and 1, and the words true/false/t/f/yes/no/y/n/on/off/1/0 in any case."""
    word = F.lower(F.try_variant_get(raw(v), "$", "string"))
    num = F.try_variant_get(raw(v), "$", "double")
    value = (
        F.when(is_bool(v), F.try_variant_get(raw(v), "$", "boolean"))
        .when(_is_number(v) & (num == 1), F.lit(True))
        .when(_is_number(v) & (num == 0), F.lit(False))
        .when(is_string(v) & word.isin(TRUE_WORDS), F.lit(True))
        .when(is_string(v) & word.isin(FALSE_WORDS), F.lit(False))
    )
    error = (
        F.when(raw(v).isNull(), F.lit(None))
        .when(is_null(v), F.lit(None) if nullable else F.lit(NULL))
        .when(_staged(v, value).isNull(), F.lit(PARSE))
    )
    return _result(value, error)


def coerce_date(v: Column, nullable: bool = True) -> tuple[Column, Column]:
    """'YYYY-MM-DD' text naming a real calendar date; '' and impossible dates fail."""
    text = F.try_variant_get(raw(v), "$", "string")
    value = F.when(is_string(v) & text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    error = (
        F.when(raw(v).isNull(), F.lit(None))
        .when(is_null(v), F.lit(None) if nullable else F.lit(NULL))
        .when(~is_string(v), F.lit(TYPE))
        .when(_staged(v, value).isNull(), F.lit(PARSE))
    )
    return _result(value, error)


def coerce_long_array(v: Column, nullable: bool = True) -> tuple[Column, Column]:
    """An array whose every element passes as an integer; non-arrays and null elements fail."""
    items = F.try_variant_get(raw(v), "$", "array<variant>")
    kinded = F.transform(items, lambda x: F.struct(x.alias("v"), F.schema_of_variant(x).alias("k")))
    value = F.transform(kinded, lambda e: coerce_long(Typed(e["v"], e["k"]), nullable=False)[0])
    error = (
        F.when(raw(v).isNull(), F.lit(None))
        .when(is_null(v), F.lit(None) if nullable else F.lit(NULL))
        .when(~is_array(v), F.lit(TYPE))
        .when(F.exists(_staged(v, value), lambda x: x.isNull()), F.lit("element"))
    )
    return _result(value, error)
