"""Validation and normalisation of payload timestamps, and UTC time buckets.

Accepted payload forms, all converted to a UTC instant truncated to
microseconds:

* ``yyyy-MM-ddTHH:mm:ss[.f{1,9}]Z`` - seconds are required before ``Z``;
* ``yyyy-MM-ddTHH:mm[:ss[.f{1,9}]]`` followed by ``+HH:MM``, ``-HH:MM`` or a
  lower-case ``z``, optionally followed by a bracketed region name that does
  not change the instant.

``T`` may be lower case.  Dates and times must exist.  Zoneless strings, a
space instead of ``T``, minutes only before an upper-case ``Z`` and epoch
numbers are refused.  Bucket helpers work on epoch microseconds, so they do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Instant form: seconds required, upper- or lower-case zone letter Z.
INSTANT_FORM = r"^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d{1,9})?[Zz]\z"
# Zoned form: seconds optional, numeric offset or lower-case z, optional region.
ZONED_FORM = (r"^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
              r"([+-]\d{2}:\d{2}|z)(\[[^\]]+\])?\z")

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def normalize_timestamp(text: Column) -> Column:
    """UTC timestamp of an accepted timestamp string, else null."""
    no_region = F.upper(F.regexp_replace(text, r"\[[^\]]*\]\z", ""))
    with_seconds = F.regexp_replace(
        no_region, r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})([+-]|Z\z)", "$1:00$2")
    return (F.when(text.rlike(INSTANT_FORM), F.upper(text).try_cast("timestamp"))
            .when(text.rlike(ZONED_FORM), with_seconds.try_cast("timestamp")))


def floor_micros(ts: Column, unit_micros: int) -> Column:
    """Epoch-aligned bucket start of ``ts`` as epoch microseconds."""
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(unit_micros))


def bucket_start(ts: Column, unit_micros: int) -> Column:
    """Epoch-aligned bucket start of ``ts`` as a timestamp."""
    return F.timestamp_micros(floor_micros(ts, unit_micros))


def bucket_end_millis(ts: Column, unit_micros: int) -> Column:
    """Exclusive epoch-aligned bucket end of ``ts`` in epoch milliseconds."""
    return F.floor((floor_micros(ts, unit_micros) + unit_micros) / 1000).cast("long")


def hour_start(ts: Column) -> Column:
    return bucket_start(ts, MICROS_PER_HOUR)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def minute_end_millis(ts: Column) -> Column:
    return bucket_end_millis(ts, MICROS_PER_MINUTE)
