"""Date expressions that do not depend on the current time or the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_format, regexp_replace, trunc, when, zeroifnull

from tablecraft.functions.columns import ColumnLike, column, recode
from tablecraft.functions.text import extract_number

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
SEASON_MONTHS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "autumn": (9, 10, 11),
}

_MONTH_FIRST_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"


def month_first_date(text: ColumnLike) -> Column:
    """Parse a month-first date such as ``6/9/2015`` or ``06/09/2015``; other formats and invalid dates yield null."""
    text = column(text)
    return when(
        text.rlike(_MONTH_FIRST_DATE_PATTERN),
        regexp_replace(text, _MONTH_FIRST_DATE_PATTERN, "$3-$1-$2").try_cast("date"),
    )


def month_start(date_col: ColumnLike) -> Column:
    """Truncate a date or timezone-naive timestamp to the first day of its month."""
    return trunc(column(date_col).cast("date"), "month")


def month_label(date_col: ColumnLike) -> Column:
    """Format a date as a year-month string such as ``2018-03``."""
    return date_format(column(date_col), "yyyy-MM")


def month_name(month: ColumnLike) -> Column:
    """Map a month number (1-12) to its English name."""
    return recode(month, dict(enumerate(MONTH_NAMES, start=1)))


def season(month: ColumnLike) -> Column:
    """Map a month number (1-12) to its Northern Hemisphere season."""
    return recode(
        month,
        {number: name for name, months in SEASON_MONTHS.items() for number in months},
    )


def months_since(year: ColumnLike, month: ColumnLike, as_of: date) -> Column:
    """Return the number of whole months from the given year and month to ``as_of``.

    A null month is treated as 0. Returns 0 if the year is null or not positive.
    """
    year = column(year).cast("long")
    elapsed = (as_of.year - year) * 12 + as_of.month - zeroifnull(column(month))
    return when(year > 0, elapsed).otherwise(0).try_cast("int")


def parse_duration_months(
    text: ColumnLike, year_units: str, month_units: str
) -> Column:
    """Parse a duration such as "3 years and 2 months" into total months; a missing component counts as 0.

    ``year_units`` and ``month_units`` are regex patterns for the stems of the unit words that follow each number.
    """
    years, months = (
        zeroifnull(
            extract_number(text, rf"(?U)(?<![0-9])([0-9]++)\s++(?:{units})")
        ).cast("long")
        for units in (year_units, month_units)
    )
    return (years * 12 + months).try_cast("int")
