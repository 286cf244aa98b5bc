"""Exact arithmetic on decimal numbers given as text, whatever their size.

Short numbers, which nearly all amounts are, are computed as decimals.  Others
would lose places or overflow there, so their digits are cut into groups and
computed group by group.  Results are text again: plain digits, without an
exponent or trailing zeros.

As with floating-point numbers, what is too large for a double is infinite,
hence no number, and what is too small for one is zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedkeeper.functions import records as R

#: No number is longer; this bounds the work on one value.
MAX_LENGTH = 1000

# Factors whose product, and terms whose difference, a decimal holds in full.
_SHORT_PRICE, _PRICE_TYPE = r"^-?[0-9]{1,9}(\.[0-9]{1,17})?$", "decimal(26,17)"
_SHORT_COUNT, _COUNT_TYPE = r"^-?[0-9]{1,9}$", "decimal(9,0)"
_SHORT_TERM, _TERM_TYPE = r"^-?[0-9]{1,18}(\.[0-9]{1,17})?$", "decimal(35,17)"

# Numbers in plain digits already, and those that only have trailing zeros to lose.
_PLAIN = r"^(0|-?[1-9][0-9]{0,17}|-?(0|[1-9][0-9]{0,17})\.[0-9]{0,16}[1-9])\z"
_PADDED = r"^(0|-?[1-9][0-9]{0,17})\.[0-9]{0,16}0\z"

_GROUP = 6
_BASE = 10**_GROUP


def number(text: Column) -> Column:
    """The text if it is a finite number, without white space around it; else NULL."""
    size = F.abs(R.to_double(text))
    return (F.when((F.length(text) > MAX_LENGTH) | size.isNull() | (size == float("inf")), F.lit(None).cast("string"))
            .when(size == 0, F.lit("0")).otherwise(R.numeric_text(text)))


def _parts(num: Column) -> Column:
    """``negative, digits, places`` of a number: digits without leading zeros, places not below 0."""
    plain = F.regexp_replace(num, "[+-]|[eE].*$", "")
    power = F.coalesce(F.regexp_extract(num, "[eE](.*)$", 1).try_cast("int"), F.lit(0))
    places = F.when(F.contains(plain, F.lit(".")), F.length(F.substring_index(plain, ".", -1))).otherwise(0) - power
    digits = F.concat(F.replace(plain, F.lit("."), F.lit("")), F.repeat(F.lit("0"), F.greatest(-places, F.lit(0))))
    return F.struct(F.startswith(num, F.lit("-")).alias("negative"), F.ltrim(digits, F.lit("0")).alias("digits"),
                    F.greatest(places, F.lit(0)).alias("places"))


def _plain(negative: Column, digits: Column, places: Column) -> Column:
    padded = F.lpad(digits, F.greatest(F.length(digits), places + 1), "0")
    whole = F.length(padded) - places
    fraction = F.rtrim(F.substr(padded, whole + 1), F.lit("0"))
    return F.concat(F.when(negative & (digits != ""), "-").otherwise(""), F.substr(padded, F.lit(1), whole),
                    F.when(fraction != "", F.concat(F.lit("."), fraction)).otherwise(""))


def _groups(digits: Column) -> Column:
    """The digits in groups of six, the lowest first."""
    n = F.greatest(F.ceil(F.length(digits) / _GROUP), F.lit(1)).cast("int")
    padded = F.lpad(digits, n * _GROUP, "0")
    return F.transform(F.sequence(n - 1, F.lit(0), F.lit(-1)),
                       lambda i: F.substr(padded, i * _GROUP + 1, F.lit(_GROUP)).cast("bigint"))


def _carried(value: Column) -> Column:
    """What a group's value passes on to the next group; rounded down, also below zero."""
    return ((value - F.pmod(value, F.lit(_BASE))) / _BASE).cast("bigint")


def _multiplied(x: Column, y: Column) -> Column:
    """The digits of the product of two numbers given as groups."""
    def group(k: Column) -> Column:
        terms = F.transform(x, lambda a, i: F.coalesce(a * F.get(y, k - i), F.lit(0)))
        return F.aggregate(terms, F.lit(0).cast("bigint"), lambda total, term: total + term)

    def add(done: Column, value: Column) -> Column:
        total = done["carry"] + value
        low = F.lpad(F.pmod(total, F.lit(_BASE)).cast("string"), _GROUP, "0")
        return F.struct(_carried(total).alias("carry"), F.concat(low, done["digits"]).alias("digits"))

    start = F.struct(F.lit(0).cast("bigint").alias("carry"), F.lit("").alias("digits"))
    groups = F.transform(F.sequence(F.lit(0), F.size(x) + F.size(y) - 1), group)
    return F.ltrim(F.aggregate(groups, start, add)["digits"], F.lit("0"))


def plain(text: Column) -> Column:
    """A number in plain digits; NULL if the text is none.  Pass a column reference."""
    other = R.once(number(text), lambda num: R.once(_parts(num), lambda p: _plain(p["negative"], p["digits"], p["places"])))
    return (F.when(text.rlike(_PLAIN), text).when(text.rlike(_PADDED), F.rtrim(F.rtrim(text, F.lit("0")), F.lit(".")))
            .otherwise(other))


def times(price: Column, count: Column) -> Column:
    """The product of two numbers; NULL if either text is none.  Pass column references."""
    def long_product(pair: Column) -> Column:
        x, y = pair["x"], pair["y"]
        digits = R.once(F.struct(_groups(x["digits"]).alias("x"), _groups(y["digits"]).alias("y")),
                        lambda g: _multiplied(g["x"], g["y"]))
        return R.once(digits, lambda d: _plain(x["negative"] != y["negative"], d, x["places"] + y["places"]))

    def parts(nums: Column) -> Column:
        return F.when(nums["x"].isNotNull() & nums["y"].isNotNull(),
                      R.once(F.struct(_parts(nums["x"]).alias("x"), _parts(nums["y"]).alias("y")), long_product))

    short = F.coalesce(price.rlike(_SHORT_PRICE) & count.rlike(_SHORT_COUNT), F.lit(False))
    return (F.when(short, R.decimal_text(price.try_cast(_PRICE_TYPE) * count.try_cast(_COUNT_TYPE)))
            .otherwise(R.once(F.struct(number(price).alias("x"), number(count).alias("y")), parts)))


def near(x: Column, y: Column) -> Column:
    """Whether two numbers in plain digits differ by one hundredth at most.  Pass column references."""
    def aligned(pair: Column) -> Column:
        places = F.greatest(pair["x"]["places"], pair["y"]["places"], F.lit(2))
        digits = [F.concat(pair[n]["digits"], F.repeat(F.lit("0"), places - pair[n]["places"])) for n in "xy"]
        hundredth = F.concat(F.lit("1"), F.repeat(F.lit("0"), places - 2))
        groups = F.struct(*[_groups(d).alias(n) for d, n in zip([*digits, hundredth], ["x", "y", "limit"])])
        return R.once(groups, lambda g: within(g, pair["x"]["negative"], pair["y"]["negative"]))

    def within(g: Column, x_negative: Column, y_negative: Column) -> Column:
        """``limit - (x - y)`` and ``limit + (x - y)`` are both zero or more."""
        last = F.greatest(F.size(g["x"]), F.size(g["y"]), F.size(g["limit"])) - 1

        def not_negative(side: int) -> Column:
            def value(i: Column) -> Column:
                a, b, limit = [F.coalesce(F.get(g[n], i), F.lit(0)) for n in ["x", "y", "limit"]]
                return limit + side * (F.when(x_negative, -a).otherwise(a) - F.when(y_negative, -b).otherwise(b))

            carry = F.aggregate(F.sequence(F.lit(0), last), F.lit(0).cast("bigint"), lambda c, i: _carried(c + value(i)))
            return carry >= 0

        return not_negative(1) & not_negative(-1)

    hundredth = F.lit("0.01").cast("decimal(3,2)")
    return (F.when(x.isNull() | y.isNull(), F.lit(None).cast("boolean"))
            .when(x.rlike(_SHORT_TERM) & y.rlike(_SHORT_TERM),
                  F.abs(x.try_cast(_TERM_TYPE) - y.try_cast(_TERM_TYPE)) <= hundredth)
            .otherwise(R.once(F.struct(_parts(x).alias("x"), _parts(y).alias("y")), aligned)))


def money(num: Column) -> Column:
    """A number in plain digits with two places at least: 50.00, 59.9, as 59.90, 0.125."""
    places = F.when(F.contains(num, F.lit(".")), F.length(F.substring_index(num, ".", -1))).otherwise(0)
    return F.when(places == 0, F.concat(num, F.lit(".00"))).when(places == 1, F.concat(num, F.lit("0"))).otherwise(num)
