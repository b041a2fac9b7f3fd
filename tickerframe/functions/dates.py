"""Date helpers: month-first range bounds and epoch-day keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Range bounds the fetch tool uses when none are given: 19 July 2007 to 19 July 2015.
DEFAULT_START = "07-19-2007"
DEFAULT_END = "07-19-2015"


def month_first_date(text: Column) -> Column:
    """Parse ``MM-dd-yyyy`` text by fixed offsets, whatever the separators.

    The text must be exactly 10 characters with digits at offsets 1-2 (month),
    4-5 (day) and 7-10 (year). Anything else, or an impossible date such as
    ``02-30-2019``, gives null.
    """
    shaped = text.rlike(r"^[0-9]{2}.[0-9]{2}.[0-9]{4}\z") & (F.length(text) == 10)
    iso = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 1, 2), F.substring(text, 4, 2))
    return F.when(shaped, F.try_to_date(iso, "yyyy-MM-dd"))


def epoch_day(date: Column) -> Column:
    """Days since 1970-01-01, negative before it; independent of clock and time zone."""
    return F.unix_date(date)


def month_first_literal(text: str) -> str:
    """Validate a month-first bound given as a parameter and return it as ISO text.

    Raises ``ValueError`` when it is not a real date, as the fetch tool would refuse it.
    """
    import datetime as _dt

    if len(text) != 10 or not (text[0:2] + text[3:5] + text[6:10]).isdigit():
        raise ValueError(f"not a MM-dd-yyyy date: {text!r}")
    try:
        day = _dt.date(int(text[6:10]), int(text[0:2]), int(text[3:5]))
    except ValueError as exc:
        raise ValueError(f"not a real date: {text!r}") from exc
    return day.isoformat()
