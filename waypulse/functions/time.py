"""Time expressions. Every result is stated in UTC whatever the session zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored ISO-8601 instants: date, 'T', time, an optional fraction of up to six
# digits, then 'Z' or a +hh:mm / -hh:mm offset. Anything else is unparseable.
ISO_INSTANT_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def instant(value: str | datetime) -> Column:
    """A timestamp literal for an ISO string ('...Z' allowed) or a datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def parse_iso_instant(col: Column) -> Column:
    """Parse a strict ISO-8601 instant string; null for any other text."""
    return F.when(col.rlike(ISO_INSTANT_RE),
                  F.try_to_timestamp(col, F.lit(ISO_INSTANT_FORMAT)))


def as_utc_wallclock(col: Column) -> Column:
    """Shift so that session-zone rendering shows the UTC wall clock."""
    return F.to_utc_timestamp(col, F.current_timezone())


def utc_format(col: Column, pattern: str) -> Column:
    return F.date_format(as_utc_wallclock(col), pattern)


def utc_date(col: Column) -> Column:
    return F.to_date(as_utc_wallclock(col))


def floor_to_minutes(col: Column, minutes: int) -> Column:
    """Start of the epoch-aligned window of ``minutes`` holding ``col``."""
    unit = minutes * 60 * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(col) / F.lit(unit)) * F.lit(unit))


def utc_hour(col: Column) -> Column:
    return floor_to_minutes(col, 60)


def duration_text(minutes: int) -> str:
    """'30 minutes', '1 hour', '2 hours', '1 hour 30 minutes'."""
    hours, rest = divmod(int(minutes), 60)
    parts = []
    if hours:
        parts.append(f"{hours} hour" + ("s" if hours != 1 else ""))
    if rest or not parts:
        parts.append(f"{rest} minute" + ("s" if rest != 1 else ""))
    return " ".join(parts)


def window_id_expr(start: Column, minutes: int, checkpoint: Column | None = None) -> Column:
    """'<start yyyy-MM-ddTHH:mm:ss>Z_<duration>[_<checkpoint>]'."""
    parts = [utc_format(start, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(duration_text(minutes))]
    if checkpoint is not None:
        parts.append(checkpoint)
    return F.concat_ws("_", *parts)


def age_parts(as_of: Column, time: Column) -> tuple[Column, Column]:
    """Floored age of ``time`` at ``as_of``: seconds, minutes or hours."""
    secs = F.floor((F.unix_micros(as_of) - F.unix_micros(time)) / F.lit(1_000_000)).cast("bigint")
    value = (F.when(time.isNull(), None)
             .when(secs < 60, secs)
             .when(secs < 3600, F.floor(secs / 60))
             .otherwise(F.floor(secs / 3600))).cast("bigint")
    unit = (F.when(time.isNull(), None)
            .when(secs < 60, F.lit("seconds"))
            .when(secs < 3600, F.lit("minutes"))
            .otherwise(F.lit("hours")))
    return value, unit
