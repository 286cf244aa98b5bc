"""Validation rules: each gives an ordered list of messages, empty when valid.

The list is one column, ``array_compact(array(when(cond, msg), ...))``, so the
order and wording are fixed by the rule and the whole check is a single
projection.  A line that is not one JSON object gets only ``Invalid JSON``.
Customers and erasure requests reject falsy values (absent, null, ``""``, 0,
false, ``[]``, ``{}``); products and transactions reject only absent or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.functions import records as R
from feedkeeper.functions.email import is_valid_email

INVALID_JSON = "Invalid JSON"
INVALID_EMAIL = "Invalid email format"
MISSING = "Missing required field: "
NO_ERASURE_KEY = "Erasure request must include at least one of customer-id or email"
PRICE_FORMAT = "Invalid price format"
PRICE_POSITIVE = "Price must be positive"
POPULARITY_FORMAT = "Invalid popularity format"
POPULARITY_POSITIVE = "Popularity must be greater than 0"
NOT_NORMALIZED = "Could not normalize transaction structure"
COST_FORMAT = "Invalid cost or quantity format"

CUSTOMER_FIELDS = ["id", "first_name", "last_name", "email"]
PRODUCT_FIELDS = ["sku", "name", "price", "category", "popularity"]


def _errors(*checks: Column) -> Column:
    return F.array_compact(F.array(*checks))


def _or_invalid_json(rec: Column, errors: Column) -> Column:
    return F.when(rec.isNull(), F.array(F.lit(INVALID_JSON))).otherwise(errors)


def email_check(value: Column) -> Column:
    """``Invalid email format`` for a truthy email that is not a matching string."""
    ok = is_valid_email(R.string_value(value))
    return F.when(R.truthy(value) & ~ok, F.lit(INVALID_EMAIL))


def customer_errors(rec: Column) -> Column:
    checks = [F.when(~R.truthy(R.field(rec, f)), F.lit(MISSING + f)) for f in CUSTOMER_FIELDS]
    checks.append(email_check(R.field(rec, "email")))
    return _or_invalid_json(rec, _errors(*checks))


def missing_fields(rec: Column, fields: list[str]) -> Column:
    """``Missing required field: f`` for each field absent or JSON null, in order."""
    return _errors(*[F.when(~R.present(rec, f) | R.json_null(R.field(rec, f)), F.lit(MISSING + f)) for f in fields])


def _number_checks(value: Column, format_msg: str, positive_msg: str) -> Column:
    """Format error for a non-number or non-finite value, else the sign error."""
    usable = R.has(value) & ~R.json_null(value)
    txt = R.text(value)
    is_num_type = R.is_number(value) | R.is_string(value)
    num = F.when(is_num_type, R.to_double(txt))
    finite = num.isNotNull() & ~F.isnan(num) & (F.abs(num) != F.lit(float("inf")))
    return (F.when(usable & ~finite, F.lit(format_msg))
            .when(usable & (num <= 0), F.lit(positive_msg)))


def product_errors(rec: Column) -> Column:
    price, pop = R.field(rec, "price"), R.field(rec, "popularity")
    checks = [F.when(~R.present(rec, f) | R.json_null(R.field(rec, f)), F.lit(MISSING + f)) for f in PRODUCT_FIELDS]
    checks.append(_number_checks(price, PRICE_FORMAT, PRICE_POSITIVE))
    checks.append(_number_checks(pop, POPULARITY_FORMAT, POPULARITY_POSITIVE))
    return _or_invalid_json(rec, _errors(*checks))


def erasure_errors(rec: Column) -> Column:
    cid, email = R.field(rec, "customer-id"), R.field(rec, "email")
    checks = [F.when(~R.truthy(cid) & ~R.truthy(email), F.lit(NO_ERASURE_KEY)), email_check(email)]
    return _or_invalid_json(rec, _errors(*checks))


def validate_customers(df: DataFrame) -> DataFrame:
    return df.withColumn("_errors", customer_errors(F.col("rec")))


def validate_products(df: DataFrame) -> DataFrame:
    return df.withColumn("_errors", product_errors(F.col("rec")))


def validate_erasure_requests(df: DataFrame) -> DataFrame:
    return df.withColumn("_errors", erasure_errors(F.col("rec")))


def email_format(df: DataFrame) -> DataFrame:
    """Each object line's string email and whether it matches the pattern."""
    email = R.string_value(R.field(F.col("rec"), "email"))
    return (df.where(F.col("is_object"))
            .select("source_path", "line_no", email.alias("email"), is_valid_email(email).alias("is_valid")))


def required_product_fields(df: DataFrame) -> DataFrame:
    return (df.where(F.col("is_object"))
            .select("source_path", "line_no", missing_fields(F.col("rec"), PRODUCT_FIELDS).alias("missing")))


def split(df: DataFrame) -> DataFrame:
    """``is_valid`` from the error list; valid rows carry ``_errors`` NULL."""
    valid = F.size("_errors") == 0
    return df.withColumn("is_valid", valid).withColumn("_errors", F.when(~valid, F.col("_errors")))
