"""The email rule shared by customers and erasure requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local part, "@", domain, a dot and a top-level domain of two or more ASCII
# letters.  ``\z`` anchors at the very end, so a trailing newline fails.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"


def is_valid_email(email: Column) -> Column:
    """True when a string email matches the pattern; NULL or empty gives false."""
    return F.coalesce(email.rlike(EMAIL_PATTERN), F.lit(False))
