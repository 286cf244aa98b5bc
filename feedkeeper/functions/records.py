"""Column expressions over a parsed JSON record.

A raw feed line is parsed once into ``map<string,variant>``.  The map keeps
the keys in document order (needed where the first matching key wins), and
each variant keeps the JSON type, so the rules can tell an absent key (SQL
NULL) from a JSON ``null`` (a variant null) from a falsy value (``""``, 0,
false, ``[]``, ``{}``).  Every helper returns a plain Column, so the rules stay
inside whole-stage code generation except for the higher-order scans over the
map entries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_TYPE = "map<string,variant>"

# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent, with JSON white space around it.
DECIMAL_TEXT = r"^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$"

_NUMERIC_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(.*\))$"
# parse_json stores a number written with a fraction or exponent but no
# fractional digits (2.0, 1e2) as DECIMAL(p,0) with p <= 18; integers are BIGINT.
_WHOLE_FLOAT_TYPE = r"^DECIMAL\(([0-9]|1[0-8]),0\)$"
# The text of a truthy value of any type: not empty, 0, false, [] or {}.
_TRUTHY_TEXT = "^[1-9A-Za-eg-z]"


def parse_record(line: Column) -> Column:
    """Parse a line into ``map<string,variant>``; NULL unless it is one JSON object.

    Single-quoted strings and ``NaN`` or infinite numbers are not JSON."""
    return F.from_json(line, RECORD_TYPE, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def field(rec: Column, key: str) -> Column:
    """The variant value of a top-level key: NULL when absent."""
    return F.try_element_at(rec, F.lit(key))


def path(value: Column, json_path: str) -> Column:
    """A variant at a JSON path inside a variant: NULL when absent."""
    return F.try_variant_get(value, json_path, "variant")


def present(rec: Column, key: str) -> Column:
    """True when the record has the key, even with a JSON null value."""
    return F.coalesce(F.map_contains_key(rec, F.lit(key)), F.lit(False))


def has(value: Column) -> Column:
    """True when a looked-up variant exists (the key was present)."""
    return value.isNotNull()


def json_null(value: Column) -> Column:
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def vtype(value: Column) -> Column:
    return F.schema_of_variant(value)


def materialize(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Add columns that are computed exactly once per row.

    The optimizer substitutes a projected expression into every filter and
    projection that refers to it; a rule that refers to a parsed field many
    times would re-parse it each time and outgrow the generated-code limit.
    Emitting the values through a one-row ``inline`` keeps them as opaque
    columns: filters above stay above, and later rules see plain references.
    """
    # The values are computed by a projection (compiled code), and only
    # references to them pass through the generator.
    staged = {f"__m_{k}": c for k, c in cols.items()}
    row = F.struct(*[F.col(t).alias(k) for t, k in zip(staged, cols)])
    return df.withColumns(staged).select(*[F.col(f"`{c}`") for c in df.columns], F.inline(F.array(row)))


def with_fields(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Materialise variant values (``_v_<name>``) and their JSON types
    (``_t_<name>``) as columns, so each is computed once per row and the rules
    refer to cheap column references."""
    df = materialize(df, {f"_v_{k}": c for k, c in fields.items()})
    return materialize(df, {f"_t_{k}": vtype(F.col(f"_v_{k}")) for k in fields})


def fv(name: str) -> Column:
    return F.col(f"_v_{name}")


def ft(name: str) -> Column:
    return F.col(f"_t_{name}")


def is_string(value: Column, t: Column | None = None) -> Column:
    t = vtype(value) if t is None else t
    return F.coalesce(t == F.lit("STRING"), F.lit(False))


def is_object(value: Column, t: Column | None = None) -> Column:
    t = vtype(value) if t is None else t
    return F.coalesce(t.startswith("OBJECT"), F.lit(False))


def is_array(value: Column, t: Column | None = None) -> Column:
    t = vtype(value) if t is None else t
    return F.coalesce(t.startswith("ARRAY"), F.lit(False))


def is_number(value: Column, t: Column | None = None) -> Column:
    t = vtype(value) if t is None else t
    return F.coalesce(t.rlike(_NUMERIC_TYPE), F.lit(False))


def string_value(value: Column, t: Column | None = None) -> Column:
    """The content of a JSON string; NULL for any other type."""
    return F.when(is_string(value, t), F.try_variant_get(value, "$", "string"))


def text(value: Column, t: Column | None = None) -> Column:
    """A JSON value as text: a string's content, a number as Python prints the
    parsed value (2.0 stays ``2.0``), other JSON as compact JSON text, null as NULL.

    The type, which is costly to derive, is only looked at for plain digits.
    """
    t = vtype(value) if t is None else t
    shown = F.try_variant_get(value, "$", "string")
    return F.when(shown.rlike("^-?[0-9]+$") & t.rlike(_WHOLE_FLOAT_TYPE), F.concat(shown, F.lit(".0"))).otherwise(shown)


def truthy(value: Column, t: Column | None = None) -> Column:
    """Python truthiness of a JSON value; absent and null are falsy."""
    t = vtype(value) if t is None else t
    return F.coalesce(
        F.when(F.try_variant_get(value, "$", "string").rlike(_TRUTHY_TEXT), F.lit(True))
        .when(value.isNull() | (t == F.lit("VOID")), F.lit(False))
        .when(t == "STRING", F.try_variant_get(value, "$", "string") != F.lit(""))
        .when(t == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
        .when(t.rlike(_NUMERIC_TYPE), F.try_variant_get(value, "$", "double") != F.lit(0.0))
        .when(t.startswith("ARRAY"), ~t.startswith("ARRAY<VOID>") | (F.to_json(value) != F.lit("[]")))
        .when(t.startswith("OBJECT"), t != F.lit("OBJECT<>"))
        .otherwise(F.lit(True)),
        F.lit(False),
    )


def null_or_absent(value: Column, t: Column | None = None) -> Column:
    t = vtype(value) if t is None else t
    return value.isNull() | F.coalesce(t == F.lit("VOID"), F.lit(False))


def array_items(value: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; NULL for other types."""
    return F.try_variant_get(value, "$", "array<variant>")


def first_entry_value(rec: Column, key_test) -> Column:
    """The value of the first entry, in document order, whose key passes
    ``key_test`` and whose value is a JSON string."""
    hits = F.filter(F.map_entries(rec), lambda e: key_test(e["key"]) & is_string(e["value"]))
    return F.try_element_at(hits, F.lit(1))["value"]


def numeric_text(text_col: Column) -> Column:
    """Text that holds a finite decimal number, else NULL (NaN and infinity are not).

    Pass a column reference: the text is referenced twice."""
    return F.when(text_col.rlike(DECIMAL_TEXT), F.trim(text_col, F.lit(" \t\r\n")))


def to_decimal(text_col: Column) -> Column:
    """Decimal of a number given as text, exact to 18 places; NULL when not a finite number or from 10^20 up."""
    return numeric_text(text_col).try_cast("decimal(38,18)")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def to_double(text_col: Column) -> Column:
    return numeric_text(text_col).try_cast("double")


def decimal_text(dec: Column) -> Column:
    """Plain text of a decimal without trailing fractional zeros: 10, 39.98."""
    return F.regexp_replace(dec.cast("string"), r"\.0+$|(\.[0-9]*[1-9])0+$", "$1")
