"""Checks on exported entries before they are labeled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# MM-dd HH:mm:ss.SSS with months 01-12, days 01-31, hours 00-23, minutes and seconds 00-59.
LOGGED_AT_PATTERN = r"^(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}$"


def valid_logged_at(col: str = "logged_at") -> F.Column:
    """A well-formed stamp whose day exists in a leap year (02-29 passes)."""
    c = F.col(col)
    exists = F.concat(F.lit("2024-"), F.substring(c, 1, 5)).try_cast("date").isNotNull()
    return F.coalesce(c.rlike(LOGGED_AT_PATTERN) & exists, F.lit(False))


def filled(col: str) -> F.Column:
    """Non-NULL and not empty after trimming blanks."""
    return F.coalesce(F.trim(F.col(col)) != F.lit(""), F.lit(False))


def validate_entries(entries: DataFrame) -> DataFrame:
    """One row per distinct entry: ``is_valid`` and the first failed check
    (bad_logged_at, missing_tag, missing_message), NULL when valid."""
    distinct = entries.distinct()
    reason = (F.when(~valid_logged_at(), F.lit("bad_logged_at"))
              .when(~filled("tag"), F.lit("missing_tag"))
              .when(~filled("message"), F.lit("missing_message")))
    return distinct.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull())
