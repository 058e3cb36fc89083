"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from paddock.sources.feeds import MISSING_MARKER

# A lap or session time written m:ss.SSS: minutes, two-digit seconds below 60,
# three-digit milliseconds.
LAP_TIME_PATTERN = r"^(\d+):([0-5]\d)\.(\d{3})$"

# The same with any two digits for the seconds, as qualifying times are taken.
SESSION_TIME_PATTERN = r"^(\d+):(\d{2})\.(\d{3})$"

# A wall-clock time on a 24-hour clock, HH:mm:ss.
CLOCK_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"

# A calendar date written yyyy-MM-dd.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def marker_to_null(c: Column | str, marker: str = MISSING_MARKER) -> Column:
    """NULL where the whole cell equals the missing-value marker, else the cell."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(marker), F.lit(None)).otherwise(c)


def full_name(name: Column | str) -> Column:
    """Forename, one space, surname of a name struct; NULL if either part is NULL."""
    name = F.col(name) if isinstance(name, str) else name
    return F.concat(name.getField("forename"), F.lit(" "), name.getField("surname"))


def race_timestamp(date: Column | str, time: Column | str) -> Column:
    """Start timestamp from a yyyy-MM-dd date and an HH:mm:ss time, read as UTC.

    NULL when either part is NULL or the text is not a valid date and time
    (24:30:00, 2021-02-30). The zone is written into the text, so the result
    does not depend on the session time zone.
    """
    date = F.col(date) if isinstance(date, str) else date
    time = F.col(time) if isinstance(time, str) else time
    text = F.concat(date, F.lit("T"), time, F.lit("Z"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))


def flag(condition: Column) -> Column:
    """1 where the condition holds, else 0 (also when it is NULL)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def is_lap_time(text: Column | str, pattern: str = LAP_TIME_PATTERN) -> Column:
    """True where the text is a well-formed m:ss.SSS time (NULL text gives false)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.rlike(pattern), F.lit(False))


def lap_time_ms(text: Column | str, pattern: str = LAP_TIME_PATTERN) -> Column:
    """Milliseconds of an m:ss.SSS time; NULL unless well-formed.

    One pattern match checks the form; the parts are then cut by position
    (minutes before the colon, seconds after it, the last three digits).
    """
    text = F.col(text) if isinstance(text, str) else text
    minutes = F.substring_index(text, ":", 1).cast("bigint")
    seconds = F.substring(F.substring_index(text, ":", -1), 1, 2).cast("bigint")
    millis = F.substring(text, -3, 3).cast("bigint")
    return F.when(is_lap_time(text, pattern), minutes * 60000 + seconds * 1000 + millis)


def is_finished(status_id: Column | str) -> Column:
    """Status 1 (finished) or 11-19 (finished n laps down)."""
    s = F.col(status_id) if isinstance(status_id, str) else status_id
    return (s == 1) | s.between(11, 19)


def valid_date(text: Column | str) -> Column:
    """The date of a yyyy-MM-dd text when it names a real calendar day, else NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
