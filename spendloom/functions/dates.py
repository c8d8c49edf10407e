"""Date expressions for the US month/day/year texts of bank exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_DATE = "M/d/yyyy"
US_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def us_date(text: Column) -> Column:
    """Parse 'M/D/YYYY' (1 or 2 digit month and day); unreadable text fails the job."""
    return F.to_date(text, US_DATE)


def try_us_date(text: Column) -> Column:
    """As ``us_date`` but null for text that is not a calendar date of that form."""
    return F.when(text.rlike(US_DATE_SHAPE), F.try_to_date(text, US_DATE))
