"""Date and time arithmetic in UTC, independent of the session and system time zones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.schemas import TIME

TimestampLike = str | int | float | date | datetime

GRAINS = ("day", "week", "month", "quarter", "year")
GRAIN_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86_400}

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_DATE = r"\d{4}-\d\d-\d\d"
_ISO_CLOCK = r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO_OFFSET = r"[+-]([01]\d|2[0-3]):[0-5]\d"
_ISO_TIME = rf"\A{_ISO_DATE}({_ISO_CLOCK}(\.\d+)?(Z|{_ISO_OFFSET})?)?\z"
_PUBLISHED_TIME = rf"\A{_ISO_DATE}{_ISO_CLOCK}\.\d\d\dZ\z"


def to_datetime(value: TimestampLike) -> datetime:
    """Convert an ISO string, Unix seconds, a date or a datetime to a UTC datetime. Naive values are treated as UTC."""
    if isinstance(value, int | float):
        return _EPOCH + timedelta(seconds=value)
    parsed = datetime.fromisoformat(
        value if isinstance(value, str) else value.isoformat()
    )
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def timestamp_literal(value: TimestampLike) -> Column:
    """Build a timestamp literal that Spark can push down to a file scan."""
    return F.timestamp_micros(
        F.lit((to_datetime(value) - _EPOCH) // timedelta(microseconds=1))
    )


def wall_clock_millis(time: Column) -> Column:
    """Convert a timestamp without time zone to epoch milliseconds, treating it as UTC and rounding down."""
    minutes = (
        F.unix_date(time.cast("date")).cast("bigint") * 24 + F.hour(time)
    ) * 60 + F.minute(time)
    return minutes * 60_000 + F.floor(F.extract(F.lit("SECOND"), time) * 1000).cast(
        "bigint"
    )


def time_bucket(time: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(time) / bucket_seconds)


def utc_day(time: Column | str = TIME) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(time, GRAIN_SECONDS["day"]).cast("int"))


def utc_year(time: Column | str = TIME) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_day(time))


def truncate(grain: str, time: Column | str = TIME) -> Column:
    """Truncate a timestamp to the second, minute, hour or UTC day."""
    return F.timestamp_seconds(
        time_bucket(time, GRAIN_SECONDS[grain]) * GRAIN_SECONDS[grain]
    )


def period_start(grain: str, time: Column | str = TIME) -> Column:
    """Return the start of the UTC period containing a timestamp: a date, or a timestamp for sub-day grains.

    Weeks start on Monday.
    """
    if grain in GRAINS:
        return utc_day(time) if grain == "day" else F.trunc(utc_day(time), grain)
    if grain in GRAIN_SECONDS:
        return truncate(grain, time)
    raise ValueError(
        f"unknown grain {grain!r}; choose from {', '.join([*GRAIN_SECONDS, *GRAINS[1:]])}"
    )


def explode_periods(date_col: str, grains: Sequence[str]) -> Column:
    """Explode a date into one row per grain, with the `grain` and `period_start` of the period containing it."""
    if unknown := sorted(set(grains).difference(GRAINS)):
        raise ValueError(
            f"unknown grains {', '.join(unknown)}; choose from {', '.join(GRAINS)}"
        )
    starts = {
        grain: F.col(date_col) if grain == "day" else F.trunc(date_col, grain)
        for grain in grains
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return F.inline(F.array(*periods))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd` date, returning null for any other input."""
    return F.when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO date with optional time, fractional seconds and offset into a timestamp, or null if invalid.

    Fractional seconds are truncated to milliseconds. The offset defaults to UTC and the time to midnight.
    """
    local_time = F.regexp_extract(text, r"\A.{10}(T.{8}(\.\d{1,3})?)?", 0)
    local_as_utc = F.concat(
        local_time, F.when(F.length(text) == 10, "T00:00:00Z").otherwise("Z")
    )
    sign = F.substring(text, -6, 1)
    hours = F.substring(text, -5, 2)
    minutes = F.substring(text, -2, 2)
    offset_ms = (hours.try_cast("bigint") * 60 + minutes.try_cast("bigint")) * 60_000
    adjustment_ms = (
        F.when(F.length(text) == 10, 0)
        .when(sign == "+", -offset_ms)
        .when(sign == "-", offset_ms)
        .otherwise(0)
    )
    epoch_ms = F.unix_millis(local_as_utc.try_cast("timestamp")) + adjustment_ms
    # Fast path: nearly all timestamps use the published format, which can be cast directly.
    return F.when(text.rlike(_PUBLISHED_TIME), text.try_cast("timestamp")).when(
        text.rlike(_ISO_TIME), F.timestamp_millis(epoch_ms)
    )


@dataclass(frozen=True)
class TimeRange:
    """A half-open time interval `[start, end)`. A bound of None leaves that side unbounded."""

    start: TimestampLike | None = None
    end: TimestampLike | None = None

    @classmethod
    def years(cls, first_year: int, last_year: int | None = None) -> TimeRange:
        """Return the range of full calendar years from `first_year` to `last_year`, inclusive."""
        return cls(date(first_year, 1, 1), date((last_year or first_year) + 1, 1, 1))

    @classmethod
    def split_at(cls, *boundaries: TimestampLike) -> list[TimeRange]:
        """Split the entire timeline into contiguous ranges at the given ascending `boundaries`."""
        return [
            cls(start, end)
            for start, end in zip((None, *boundaries), (*boundaries, None), strict=True)
        ]

    def holds(self, time: str = TIME) -> Column:
        """Build a predicate that checks whether a timestamp column is in the range."""
        in_range = F.lit(True)
        if self.start is not None:
            in_range &= F.col(time) >= timestamp_literal(self.start)
        if self.end is not None:
            in_range &= F.col(time) < timestamp_literal(self.end)
        return in_range

    def covers(self, df: DataFrame) -> Column:
        """Build a range predicate for events or stored rows. Also checks `day`, if present, for partition pruning."""
        in_range = self.holds()
        if "day" in df.columns and self.start is not None:
            in_range &= F.col("day") >= to_datetime(self.start).date()
        if "day" in df.columns and self.end is not None:
            in_range &= (
                F.col("day") <= (to_datetime(self.end) - timedelta.resolution).date()
            )
        return in_range

    def select(self, df: DataFrame) -> DataFrame:
        """Filter events or stored rows to the range."""
        return df.filter(self.covers(df))
