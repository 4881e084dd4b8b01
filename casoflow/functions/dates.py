"""The date rule: turn the feed's date text into a DATE.

The feed writes dates in four forms, chosen per record:

    yyyy-MM-dd                 2021-03-06
    yyyy-MM-dd HH:mm:ss        2021-03-06 00:00:00
    yyyy-MM-ddTHH:mm:ss.SSS    2021-03-06T00:00:00.000
    d/M/yyyy H:mm:ss           6/3/2021 0:00:00      (day first)

Text is trimmed first. Any other text, and any impossible date or time such as
2021-02-30 or 31/4/2021, gives NULL. The rule is written with built-in string and
date expressions, so it never raises and gives the same answer whatever the
session's ANSI mode, time zone or legacy parser policy; it stays inside
whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The four accepted forms as one anchored pattern: the three ISO forms and the
# day-first form with one- or two-digit day, month and hour.
DATE_SHAPE = (
    r"^(\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}\.\d{3})?"
    r"|\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2})\z"
)

BLANKS = " \t"


def trim_blanks(c: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.btrim(c, F.lit(BLANKS))


def parse_feed_date(c: Column | str) -> Column:
    """Apply the date rule to a text column; returns a DATE column.

    One pattern check guards the conversion, so the parts, cut out by
    position (ISO forms) or between separators (day-first form), are digits
    whenever they are cast. `try_make_timestamp_ntz` turns impossible dates
    and times into NULL in any ANSI mode, and a time-zone-free timestamp
    gives the date written. Each part appears once in the expression, which
    stays small even where the optimizer copies it into a pushed-down filter.
    """
    raw = F.col(c) if isinstance(c, str) else c
    t = trim_blanks(raw.cast("string"))
    iso = F.substring(t, 5, 1) == F.lit("-")
    with_time = F.length(t) > 10
    dmy_date = F.substring_index(t, " ", 1)
    dmy_time = F.substring_index(t, " ", -1)

    def part(iso_part: Column, dmy_part: Column) -> Column:
        return F.when(iso, iso_part).otherwise(dmy_part).cast("int")

    def time_part(iso_part: Column, dmy_part: Column) -> Column:
        return F.when(with_time, part(iso_part, dmy_part)).otherwise(F.lit(0))

    y = part(F.substring(t, 1, 4), F.substring_index(dmy_date, "/", -1))
    m = part(F.substring(t, 6, 2), F.substring_index(F.substring_index(dmy_date, "/", 2), "/", -1))
    d = part(F.substring(t, 9, 2), F.substring_index(dmy_date, "/", 1))
    hh = time_part(F.substring(t, 12, 2), F.substring_index(dmy_time, ":", 1))
    mi = time_part(F.substring(t, 15, 2), F.substring_index(F.substring_index(dmy_time, ":", 2), ":", -1))
    ss = time_part(F.substring(t, 18, 2), F.substring_index(dmy_time, ":", -1))
    stamp = F.try_make_timestamp_ntz(y, m, d, hh, mi, F.when(ss <= 59, ss))
    return F.when(t.rlike(DATE_SHAPE), F.to_date(stamp))


def with_feed_dates(df: DataFrame, columns: dict[str, Column | str]) -> DataFrame:
    """Add DATE columns by the date rule: output name -> source text column."""
    return df.withColumns({name: parse_feed_date(src) for name, src in columns.items()})


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC of a TIMESTAMP, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def month_label(d: Column | str) -> Column:
    """A date written as 'yyyy-MM'."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(c, "yyyy-MM")
