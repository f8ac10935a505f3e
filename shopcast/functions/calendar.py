"""Calendar parts of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday(date="date") -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(F.col(date))


def calendar_columns(date="date") -> dict[str, Column]:
    d = F.col(date)
    return {
        "weekday": F.weekday(d),
        "day_of_month": F.dayofmonth(d),
        "day_of_year": F.dayofyear(d),
        "iso_week": F.weekofyear(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "year": F.year(d),
        "is_weekend": F.when(F.weekday(d) >= 5, 1).otherwise(0),
    }


def month_start(date="date") -> Column:
    return F.trunc(F.col(date), "month")


# English three-letter month and weekday names.
MONTH_ABBR = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
WEEKDAY_ABBR = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def month_abbr(date="date") -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBR]), F.month(F.col(date)))


def weekday_abbr(date="date") -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in WEEKDAY_ABBR]), F.weekday(F.col(date)) + 1)


def quarter_label(date="date") -> Column:
    d = F.col(date)
    return F.concat(F.year(d).cast("string"), F.lit(" Q"), F.quarter(d).cast("string"))
