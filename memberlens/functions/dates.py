"""Date parsing and day arithmetic as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Range of dates a nanosecond timestamp in a signed 64-bit integer can
# hold; join dates outside it are treated as unparseable.
MIN_PARSE_DATE = "1677-09-22"
MAX_PARSE_DATE = "2262-04-11"

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
SURROUNDING_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(
    text: Column | str,
    fmt: str = "yyyy-MM-dd",
    pattern: str = ISO_DATE_PATTERN,
    lo: str = MIN_PARSE_DATE,
    hi: str = MAX_PARSE_DATE,
) -> Column:
    """Lenient parse of date text to a ``timestamp_ntz`` at midnight.

    Surrounding white space is trimmed; the text must match ``pattern``
    exactly (four-digit year, two-digit month and day for the default), be
    a real calendar date and lie between ``lo`` and ``hi``.  Anything else,
    including empty text, gives null.
    """
    trimmed = F.regexp_replace(_col(text), SURROUNDING_SPACE, "")
    parsed = F.try_to_date(trimmed, fmt)
    valid = trimmed.rlike(pattern) & parsed.between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    return F.when(valid, parsed.cast("timestamp_ntz"))


def parse_datetime(value: Column | str, strict: bool = True, fmt: str | None = None) -> Column:
    """Parse text (or pass a timestamp) to ``timestamp_ntz``.

    A timestamp must lie between ``MIN_PARSE_DATE`` and ``MAX_PARSE_DATE``.
    Lenient parsing turns any other value into null.  Strict parsing fails
    the query on the first value that is not null and does not parse.
    """
    col = _col(value)
    if fmt is None:
        parsed = col.try_cast("timestamp_ntz")
    else:
        parsed = F.try_to_timestamp(col, F.lit(fmt)).cast("timestamp_ntz")
    in_range = parsed.cast("date").between(F.lit(MIN_PARSE_DATE).cast("date"), F.lit(MAX_PARSE_DATE).cast("date"))
    parsed = F.when(in_range, parsed)
    if not strict:
        return parsed
    return F.when(col.isNotNull() & parsed.isNull(), F.raise_error(
        F.concat(F.lit("not a valid timestamp: "), col.cast("string"))
    ).cast("timestamp_ntz")).otherwise(parsed)


def year_month(ts: Column | str, missing: str | None = "NaT") -> Column:
    """``yyyy-MM`` label of a date or timestamp; ``missing`` when it is null."""
    label = F.date_format(_col(ts), "yyyy-MM")
    return label if missing is None else F.coalesce(label, F.lit(missing))


MICROS_PER_DAY = 86_400_000_000


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp without time zone.

    Built from the calendar fields (whole days since 1970, then hours,
    minutes and exact seconds of the day), so the result is the same in
    every session time zone; arithmetic that goes through an instant would
    shift times that fall in a daylight-saving gap of the session's zone.
    """
    t = _col(ts).cast("timestamp_ntz")
    days = F.datediff(t.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), t)
    of_day = (F.hour(t) * 3600 + F.minute(t) * 60).cast("long") * 1_000_000 + (seconds * 1_000_000).cast("long")
    return days * MICROS_PER_DAY + of_day


def days_between(start: Column | str, end: Column | str, rule: str = "calendar") -> Column:
    """Whole days from ``start`` to ``end`` as an int.

    ``calendar`` counts calendar-date boundaries (23:00 to 01:00 the next
    day is 1); ``elapsed`` counts completed 24-hour periods (the same span
    is 0), truncated toward zero.  The two agree on values at midnight.
    Both work on dates and timestamps without time zone alone, so the
    session time zone plays no part.
    """
    s, e = _col(start), _col(end)
    if rule == "calendar":
        return F.datediff(e.cast("date"), s.cast("date"))
    if rule == "elapsed":
        elapsed = epoch_micros(e) - epoch_micros(s)
        return F.call_function("div", elapsed, F.lit(MICROS_PER_DAY)).cast("int")
    raise ValueError(f"unknown day rule {rule!r}; use 'calendar' or 'elapsed'")
