"""UTC time buckets, time ranges and strict timestamp parsing, all independent of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_from_unix_date,
    floor,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from millrace.functions.numbers import ColumnOrName, as_column, floor_div, parse_number

SECOND, MINUTE, HOUR, DAY = 1, 60, 3_600, 86_400

# Spreadsheet serial dates for 1970-01-01, the first day after the nonexistent 1900-02-29, and 9999-12-31.
SERIAL_EPOCH = 25_569
FIRST_SERIAL_DAY = 61
LAST_SERIAL_DAY = 2_958_465

TimestampLike = datetime | str

_UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_DATETIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def as_utc(value: TimestampLike) -> datetime:
    """Convert a datetime or ISO string to a timezone-aware UTC datetime. Naive values are treated as UTC."""
    dt = datetime.fromisoformat(value) if isinstance(value, str) else value
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(value: TimestampLike) -> Column:
    """Build a timestamp literal from a datetime or ISO string."""
    return timestamp_micros(
        lit((as_utc(value) - _UNIX_EPOCH) // timedelta(microseconds=1))
    )


@dataclass(frozen=True)
class Period:
    """A time range. An omitted bound leaves that side unbounded; ``closed`` specifies which bounds are inclusive."""

    start: TimestampLike | None = None
    end: TimestampLike | None = None
    closed: Literal["both", "start", "end"] = "both"

    def holds(self, ts: ColumnOrName) -> Column:
        ts, in_range = as_column(ts), lit(True)
        if self.start is not None:
            in_range &= (
                ts > timestamp_literal(self.start)
                if self.closed == "end"
                else ts >= timestamp_literal(self.start)
            )
        if self.end is not None:
            in_range &= (
                ts < timestamp_literal(self.end)
                if self.closed == "start"
                else ts <= timestamp_literal(self.end)
            )
        return in_range

    def whole_seconds(self) -> "Period":
        """Return the half-open range covering every whole second that starts within this range."""

        def next_whole_second(bound: TimestampLike, inclusive: bool) -> datetime:
            return (
                as_utc(bound) + timedelta(seconds=1, microseconds=-inclusive)
            ).replace(microsecond=0)

        start = self.start and next_whole_second(self.start, self.closed != "end")
        return Period(
            start,
            self.end and next_whole_second(self.end, self.closed == "start"),
            closed="start",
        )

    def whole_months(self) -> "Period":
        """Return the half-open range covering every calendar month that overlaps this range."""

        def start_of_month(dt: datetime, month_offset: int) -> datetime:
            year, month_index = divmod(dt.year * 12 + dt.month - 1 + month_offset, 12)
            return datetime(year, month_index + 1, 1, tzinfo=UTC)

        last = self.end and as_utc(self.end) - timedelta(
            microseconds=self.closed == "start"
        )
        return Period(
            self.start and start_of_month(as_utc(self.start), 0),
            last and start_of_month(last, 1),
            closed="start",
        )


ALL_TIME = Period()


def time_bucket_index(ts: ColumnOrName, seconds: Column | int) -> Column:
    """Return the index of the ``seconds``-wide bucket containing ``ts``, counted from the Unix epoch."""
    return floor_div(unix_seconds(ts), seconds)


def bucket_start(
    ts: ColumnOrName, seconds: int, origin: TimestampLike | None = None
) -> Column:
    """Return the start of the bucket containing ``ts``. Buckets are aligned to ``origin`` (default: the Unix epoch)."""
    if seconds < 1:
        raise ValueError(f"a bucket must be at least one second wide, not {seconds}")
    micros = unix_micros(ts)
    elapsed = (
        micros if origin is None else micros - unix_micros(timestamp_literal(origin))
    )
    return timestamp_micros(micros - pmod(elapsed, lit(seconds * 1_000_000)))


def is_on_grid(ts: ColumnOrName, seconds: int) -> Column:
    """Check whether a timestamp is an exact multiple of ``seconds`` since the Unix epoch."""
    return unix_micros(ts) % (seconds * 1_000_000) == 0


def to_utc_date(ts: ColumnOrName) -> Column:
    return date_from_unix_date(time_bucket_index(ts, DAY).cast("int"))


def month_start(ts: ColumnOrName, months: int = 1) -> Column:
    """Truncate ``ts`` to the start of its calendar month, or of its ``months``-month bucket aligned to January."""
    start_date = trunc(to_utc_date(ts), "month")
    if months > 1:
        start_date = add_months(start_date, -((month(start_date) - 1) % months))
    return timestamp_seconds(unix_date(start_date).cast("bigint") * DAY)


def parse_time(text: ColumnOrName, zone: str = "UTC", fraction: bool = False) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` as local time in ``zone``, or return null if it is malformed or invalid.

    With ``fraction``, up to six fractional-second digits are allowed.
    """
    text = as_column(text)
    pattern = _DATETIME_PATTERN + (r"(\.[0-9]{1,6})?\z" if fraction else r"\z")
    local_ts = when(text.rlike(pattern), concat(text, lit("Z")).try_cast("timestamp"))
    return local_ts if zone == "UTC" else to_utc_timestamp(local_ts, zone)


def parse_minute(text: ColumnOrName, zone: str = "UTC") -> Column:
    """Like :func:`parse_time`, for ``YYYY-MM-DD HH:MM``."""
    return parse_time(concat(text, lit(":00")), zone)


def parse_serial_day(text: ColumnOrName, zone: str = "UTC") -> Column:
    """Parse a spreadsheet serial date, or return null if it is non-numeric or out of range."""
    return from_serial_day(parse_number(text), zone)


def from_serial_day(
    serial: Column, zone: str = "UTC", offset_days: Column | int = 0
) -> Column:
    """Convert a spreadsheet serial date plus ``offset_days`` to a timestamp, rounded to the nearest second.

    Decimal arithmetic keeps the half-up rounding exact.
    """
    seconds = floor(
        ((serial.cast("decimal(23,15)") - SERIAL_EPOCH) * (2 * DAY) + 1) / 2
    ).cast("bigint")
    local_ts = when(
        serial.between(FIRST_SERIAL_DAY, LAST_SERIAL_DAY),
        timestamp_seconds(seconds + offset_days * DAY),
    )
    return local_ts if zone == "UTC" else to_utc_timestamp(local_ts, zone)


def parse_epoch_seconds(text: ColumnOrName) -> Column:
    """Parse 1 to 10 digits as epoch seconds, or return null for any other string."""
    text = as_column(text)
    return when(
        text.rlike(r"\A[0-9]{1,10}\z"), timestamp_seconds(text.try_cast("bigint"))
    )


def parse_epoch_millis(text: ColumnOrName) -> Column:
    """Parse 1 to 13 digits as epoch milliseconds, or return null for any other string."""
    text = as_column(text)
    return when(
        text.rlike(r"\A[0-9]{1,13}\z"), timestamp_millis(text.try_cast("bigint"))
    )
