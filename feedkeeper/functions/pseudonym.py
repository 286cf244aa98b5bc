"""Replacement values written over an erased customer's personal data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MASKED_NAME = "ANONYMIZED"
PSEUDONYM_PREFIX = "anon_"
PSEUDONYM_DOMAIN = "@example.com"


def pseudonymous_email(customer_id: Column) -> Column:
    """``anon_`` + first 8 hex digits of SHA-256 of the id's UTF-8 bytes + ``@example.com``.

    The value depends on the id alone, so masking is repeatable.  This is
    pseudonymisation: the id itself is kept.
    """
    return F.concat(F.lit(PSEUDONYM_PREFIX), F.substring(F.sha2(customer_id, 256), 1, 8),
                    F.lit(PSEUDONYM_DOMAIN))


# Reference SQL (DuckDB dialect) over ``customer_store``.
PSEUDONYMOUS_EMAIL_SQL = """
SELECT id, 'anon_' || substr(sha256(id), 1, 8) || '@example.com' AS pseudonym FROM customer_store
"""
