"""Safe conversion of landed date text, and the year/month partition keys.

Landed facts carry dates as text of mixed shapes, with junk and impossible
dates mixed in. A value converts only when the whole text reads ``YYYY-MM-DD``,
optionally followed by a space or ``T`` and ``HH:MM:SS`` with up to six fraction
digits. Anything else, including impossible calendar dates, becomes NULL and
the row is kept. All expressions are built-in Spark functions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The accepted date text: a date, optionally a time with up to six fraction digits.
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?\z"


def moment(at: dt.datetime) -> Column:
    """A fixed zone-less time; a plain literal would shift with the zone of the machine that plans the query."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """Date text to a zone-less timestamp, NULL when it does not parse.

    ``dtype`` is the landed type of the column when known. Text is checked
    against :data:`DATE_TEXT_PATTERN` and then cast with ``try_cast``, which
    turns impossible dates such as 2023-02-29 into NULL. Columns that already
    hold dates or timestamps are converted directly; other types give a typed
    NULL, as a failed cast would.
    """
    c = _col(c)
    if dtype is None or isinstance(dtype, T.StringType):
        return F.when(c.rlike(DATE_TEXT_PATTERN), c.try_cast("timestamp_ntz"))
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        return c.cast("timestamp_ntz")
    return F.lit(None).cast("timestamp_ntz")


def parse_date(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """Date text to a date (the time part is dropped), NULL when it does not parse."""
    return parse_timestamp(c, dtype).cast("date")


def year_key(c: Column | str) -> Column:
    """1 January of the value's year, as a date (NULL stays NULL)."""
    return F.trunc(_col(c).cast("date"), "year")


def month_key(c: Column | str) -> Column:
    """The first day of the value's month, as a date (NULL stays NULL)."""
    return F.trunc(_col(c).cast("date"), "month")
