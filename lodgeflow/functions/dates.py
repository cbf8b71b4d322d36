"""Date parsing and date features as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written as four-digit year, two-digit month and two-digit day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(text: Column) -> Column:
    """The date written exactly as yyyy-MM-dd, else null (impossible dates included)."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


# Date layouts a delivered file may use besides the standard one.
SLASH_DATE_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"


def parse_date(text: Column, allow_slashes: bool = False) -> Column:
    """The date of a yyyy-MM-dd text (or yyyy/MM/dd when allowed); any other non-null text fails the job."""
    parsed = strict_date(text)
    if allow_slashes:
        parsed = F.coalesce(parsed, F.when(text.rlike(SLASH_DATE_PATTERN), F.try_to_date(text, "yyyy/MM/dd")))
    return F.when(text.isNull(), F.lit(None).cast("date")).otherwise(
        F.coalesce(parsed, F.raise_error(F.concat(F.lit("not a yyyy-MM-dd date: '"), text, F.lit("'"))).cast("date"))
    )
