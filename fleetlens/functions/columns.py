"""Column expressions shared by the operators.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# Characters that are not allowed in file paths on the servers' file systems;
# they are removed from names before names are used in backup paths.
PATH_UNSAFE_CHARS = '\\/:*?"<>|'

# Instance name reported when a server name carries no "\NAMED" part.
DEFAULT_INSTANCE_NAME = "MSSQLSERVER"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- series keys

def label_entries(labels: str | Column = "labels") -> Column:
    """The label map as an array of (key, value) entries sorted by key.

    Maps are not orderable or groupable in Spark, and the same series arrives
    with its labels in any key order; the sorted entries identify the label set
    exactly and can be hashed, grouped and joined.  No lambda is involved, so
    this is cheap to compute on every raw row.
    """
    return F.sort_array(F.map_entries(col(labels)))


def series_from_entries(entries: str | Column) -> Column:
    """``key=value`` text of sorted label entries, joined by commas."""
    return F.array_join(F.transform(col(entries), lambda e: F.concat(e["key"], F.lit("="), e["value"])), ",")


def series_key(labels: str | Column = "labels") -> Column:
    """Canonical text of a label map: entries sorted by key, ``key=value``, joined by commas."""
    return series_from_entries(label_entries(labels))


def sorted_labels(labels: str | Column = "labels") -> Column:
    """The same label map rebuilt with its keys in sorted order."""
    return F.map_from_entries(F.sort_array(F.map_entries(col(labels))))


def label(name: str, labels: str | Column = "labels") -> Column:
    """Value of one label, null when the series does not carry it."""
    return F.try_element_at(col(labels), F.lit(name))


# ---------------------------------------------------------------- time

def utc_ts(text: str) -> Column:
    """A timestamp literal read as UTC whatever the session time zone is.

    ``"2026-02-09 00:00:00"`` becomes the instant 2026-02-09T00:00Z; the value is
    a constant, so filters on it still reach the Parquet scan.
    """
    import datetime as _dt

    t = _dt.datetime.fromisoformat(text)
    if t.tzinfo is None:
        t = t.replace(tzinfo=_dt.timezone.utc)
    micros = int(t.timestamp()) * MICROS_PER_SECOND + t.microsecond
    return F.timestamp_micros(F.lit(micros))


def epoch_micros(ts: str | Column) -> Column:
    return F.unix_micros(col(ts))


def epoch_seconds(ts: str | Column) -> Column:
    """Fractional epoch seconds of a timestamp (microsecond precision)."""
    return F.unix_micros(col(ts)) / F.lit(float(MICROS_PER_SECOND))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Elapsed seconds between two timestamps, as a double."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def _floor_micros(ts: str | Column, width: int) -> Column:
    micros = F.unix_micros(col(ts))
    return micros - F.pmod(micros, F.lit(width))


def bucket_floor(ts: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket ``[k*w, (k+1)*w)`` holding ``ts`` (exact integer math)."""
    return F.timestamp_micros(_floor_micros(ts, seconds * MICROS_PER_SECOND))


def bucket_ceil(ts: str | Column, seconds: int) -> Column:
    """End of the epoch-aligned range ``(t - w, t]`` holding ``ts``: the smallest step ``t >= ts``."""
    width = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(col(ts))
    floor = _floor_micros(ts, width)
    return F.timestamp_micros(F.when(floor == micros, floor).otherwise(floor + F.lit(width)))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    day = 86400 * MICROS_PER_SECOND
    return F.date_from_unix_date((_floor_micros(ts, day) / F.lit(day)).cast("int"))


def duration_text(seconds: str | Column) -> Column:
    """``[d.]hh:mm:ss`` text of a whole number of seconds; days only when there is one."""
    s = col(seconds)
    days = F.floor(s / 86400)
    rem = s - days * 86400
    hms = F.concat_ws(":", F.lpad(F.floor(rem / 3600).cast("string"), 2, "0"),
                      F.lpad(F.floor((rem % 3600) / 60).cast("string"), 2, "0"),
                      F.lpad((rem % 60).cast("string"), 2, "0"))
    return F.when(s.isNull(), F.lit(None)).when(days > 0, F.concat(days.cast("string"), F.lit("."), hms)).otherwise(hms)


# ---------------------------------------------------------------- values

def is_finite(value: str | Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    v = col(value)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def floor_at_zero(value: str | Column) -> Column:
    """``max(0, v)`` that keeps a missing value missing (``greatest`` would skip the null)."""
    v = col(value)
    return F.when(v.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(F.lit(0.0), v))


# ---------------------------------------------------------------- names

def remove_path_unsafe(name: str | Column) -> Column:
    """Name with the characters ``\\ / : * ? " < > |`` removed."""
    return F.translate(col(name), PATH_UNSAFE_CHARS, "")


def like_literal(text: str) -> str:
    """Escape a literal so that LIKE matches it character for character."""
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def star_pattern_to_like(pattern: str) -> str:
    """``*`` wildcard pattern to a LIKE pattern where every other character is literal."""
    return "%".join(like_literal(part) for part in pattern.split("*"))


def percent_pattern_to_like(pattern: str) -> str:
    """``%`` wildcard pattern to a LIKE pattern where ``_`` (and all else) is literal."""
    return "%".join(like_literal(part) for part in pattern.split("%"))
