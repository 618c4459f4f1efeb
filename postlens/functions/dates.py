"""Column expressions for the three time encodings posts carry.

* archive text ``Wed Oct 30 01:02:03 +0000 2024``;
* ISO-8601 text with an offset or ``Z`` (live documents);
* whole epoch milliseconds as digits (some live documents).

Spark cannot parse an ``EEE`` weekday, so the weekday is checked by a
pattern and cut off before parsing.  Every parser here returns NULL on text
it does not recognise instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

ARCHIVE_TIME = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"\d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
)
ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"
DIGITS = r"^\d+$"
# The last millisecond that a timestamp can hold, rounded down.
LAST_MILLIS = 9_223_372_036_854_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_archive_time(text: Column | str) -> Column:
    """Archive post time text as a timestamp; anything else gives NULL."""
    t = _c(text)
    return F.when(
        t.rlike(ARCHIVE_TIME),
        F.try_to_timestamp(F.substring(t, 5, 100), F.lit("MMM dd HH:mm:ss Z yyyy")),
    )


def month_number(abbrev: Column) -> Column:
    """'Jan' -> '1' ... 'Dec' -> '12' (exact case); anything else NULL."""
    mapping = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(str(i + 1)))])
    return F.try_element_at(mapping, abbrev)


def date_parts(text: Column | str) -> tuple[Column, Column]:
    """(day, month) strings from archive time text split on single spaces.

    day is the third piece as is; month the second piece as a month number.
    Both are NULL when either piece is missing or the month is not one of the
    twelve English abbreviations.
    """
    pieces = F.split(_c(text), " ", -1)
    month = month_number(F.get(pieces, 1))
    day = F.get(pieces, 2)
    ok = month.isNotNull() & day.isNotNull()
    return F.when(ok, day), F.when(ok, month)


def parse_document_time(text: Column | str) -> Column:
    """Timestamp of a live document's ``date``: ISO-8601 text or epoch millis."""
    t = _c(text)
    iso = F.when(t.rlike(ISO_TIME), F.try_to_timestamp(t))
    number = F.when(t.rlike(DIGITS), t.try_cast("long"))
    millis = F.timestamp_millis(F.when(number <= LAST_MILLIS, number))
    return F.coalesce(iso, millis)


def document_epoch_millis(text: Column | str) -> Column:
    """A live document's ``date`` as epoch milliseconds (digits taken as is)."""
    t = _c(text)
    digits = F.when(t.rlike(DIGITS), t.try_cast("long"))
    iso = F.when(t.rlike(ISO_TIME), F.unix_millis(F.try_to_timestamp(t)))
    return F.coalesce(digits, iso)


def iso_millis_utc(ts: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` text in UTC (literal Z)."""
    return F.date_format(F.to_utc_timestamp(_c(ts), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def truncate_millis(ts: Column | str) -> Column:
    """Cut a timestamp to whole milliseconds."""
    return F.timestamp_millis(F.unix_millis(_c(ts)))
