"""Wall-clock time arithmetic that is independent of the session time zone.

`date_trunc` and `timestampdiff` convert through the session time zone, which shifts times around
DST transitions. These functions compute offsets from a TIMESTAMP_NTZ epoch instead.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    cos,
    count,
    element_at,
    expr,
    floor,
    hour,
    lit,
    month,
    raise_error,
    regexp_replace,
    regexp_substr,
    rint,
    sin,
    to_date,
    trunc,
    try_to_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

TIME_PATTERN = r"^(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DATE = r"(\d{4}-\d\d-\d\d)"
_SLASHED = r"(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)"
UTC_OFFSET_PATTERN = r"(?:Z|UTC|GMT|[+-]\d\d(?::?\d\d)?)"
WEEKDAY_PATTERN = (
    "(?i:(?:Mon|Tues?|Wed(?:nes)?|Thu(?:rs?)?|Fri|Sat(?:ur)?|Sun)(?:day)?)(?=,? )"
)
# Common formats in priority order, each mapped to a regex and the replacement that normalizes it.
KNOWN_FORMATS = {
    "yyyy-MM-dd HH:mm:ss": (rf"{_DATE} (.*)", "$1 $2"),
    "yyyy-MM-ddTHH:mm:ss": (rf"{_DATE}T(.*)", "$1 $2"),
    "yyyy-MM-dd HH:mm": (rf"{_DATE} (\d\d:\d\d)", "$1 $2:00"),
    "yyyy-MM-dd": (_DATE, "$1 00:00:00"),
    "dd/MM/yyyy HH:mm": (_SLASHED, "$3-$2-$1 $4:00"),
    "MM/dd/yyyy HH:mm": (_SLASHED, "$3-$1-$2 $4:00"),
}


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def parse_time(
    text: Column | str,
    strict: bool = False,
    time_format: str | None = None,
    fractions: bool = False,
) -> Column:
    """Read a real time written exactly as yyyy-MM-dd HH:mm:ss, or in `time_format`.

    That is one of the `KNOWN_FORMATS`, or any pattern of Spark. It may begin with a weekday, which is not checked
    against the date. An offset at its end, or before a final year, may be written in any usual way and is not applied.
    Other text is null, or an error if `strict`. Parts of a second stay only with `fractions`.
    """
    text = _to_column(text)
    if time_format in KNOWN_FORMATS:
        regex, template = KNOWN_FORMATS[time_format]
        parsed = when(
            text.rlike(rf"^{regex}\z"),
            parse_time(regexp_replace(text, rf"^{regex}\z", template)),
        )
    elif time_format:
        local_text, pattern = _strip_weekday_and_offset(text, time_format)
        # Parse as UTC so that DST transitions in the session time zone cannot shift the value.
        instant = try_to_timestamp(concat(local_text, lit(" Z")), lit(f"{pattern} X"))
        seconds = (
            unix_micros(instant).cast("decimal(18)") / 10**6
            if fractions
            else unix_seconds(instant)
        )
        parsed = from_epoch_seconds(seconds)
    else:
        parsed = when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    return coalesce(
        parsed,
        when(text.isNotNull(), raise_error(concat(lit("not a valid time: "), text))),
    )


def _strip_weekday_and_offset(text: Column, pattern: str) -> tuple[Column, str]:
    """Strip the weekday (Spark cannot parse it) and UTC offset (Spark would apply it) from the text and pattern."""
    if (stripped := re.sub("^( *)E+", r"\1", pattern)) != pattern:
        text = regexp_replace(text, f"^( *){WEEKDAY_PATTERN}", "$1")
        pattern = stripped
    if (stripped := re.sub("[XxZ]+(?= y+$)", "", pattern)) != pattern:
        return regexp_replace(text, rf"{UTC_OFFSET_PATTERN}(?= \d+\z)", ""), stripped
    if (stripped := pattern.rstrip("XxZ")) != pattern:
        return regexp_substr(text, lit(rf"^.*(?={UTC_OFFSET_PATTERN}\z)")), stripped
    return text, pattern


def infer_time_format(text: Column | str) -> Column:
    """Aggregate to the `KNOWN_FORMATS` key that parses the most values (the first on ties), or null if none match."""
    counts = array(
        *(count(parse_time(text, time_format=name)) for name in KNOWN_FORMATS)
    )
    best_index = array_position(counts, array_max(counts)).cast("int")
    return when(array_max(counts) > 0, element_at(lit(list(KNOWN_FORMATS)), best_index))


def parse_period_time(text: Column | str) -> Column:
    """Read either end of a monitoring period, written exactly as dd/MM/yyyy HH:mm. Other text is null."""
    return parse_time(text, time_format="dd/MM/yyyy HH:mm")


def epoch_seconds(time: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00."""
    return (_to_column(time) - _epoch()).cast("bigint")


def from_epoch_seconds(seconds: Column | str) -> Column:
    return _epoch() + _to_column(seconds).cast("interval second")


def time_bucket_index(time: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width `seconds` that contains `time`."""
    return floor(epoch_seconds(time) / seconds)


def epoch_day(time: Column | str) -> Column:
    """Return the days since 1970-01-01."""
    return unix_date(to_date(time))


def nearest_epoch_hour(time: Column | str) -> Column:
    """Return the hours since the epoch, rounded to the nearest hour (half to even)."""
    return rint(epoch_seconds(time) / SECONDS_PER_HOUR).cast("bigint")


def hour_start(epoch_hour: Column | str) -> Column:
    """Convert hours since the epoch to the timestamp at the start of that hour."""
    return from_epoch_seconds(_to_column(epoch_hour) * SECONDS_PER_HOUR)


def nearest_hour(time: Column | str) -> Column:
    return hour_start(nearest_epoch_hour(time))


def truncate_to_hour(time: Column | str) -> Column:
    """Truncate the timestamp to the start of its hour."""
    return hour_start(time_bucket_index(time, SECONDS_PER_HOUR))


def is_on_the_hour(time: Column | str) -> Column:
    return epoch_seconds(time) % SECONDS_PER_HOUR == 0


def month_start(time: Column | str) -> Column:
    """Return the first day of the timestamp's month, as a date."""
    return trunc(to_date(time), "month")


def calendar_parts(time: Column | str) -> dict[str, Column]:
    """Extract the hour (0 to 23), month (January is 1) and weekday (Monday is 0)."""
    return {"hour": hour(time), "month": month(time), "weekday": weekday(time)}


def calendar_categories(time: Column | str) -> dict[str, Column]:
    """Return the calendar parts as unpadded strings, so that they are one-hot encoded as categories."""
    return {
        f"{name}_cat": part.cast("string")
        for name, part in calendar_parts(time).items()
    }


def cyclic_coordinates(time: Column | str) -> dict[str, Column]:
    """Encode hour and month as sine/cosine pairs, so that 23:00 is close to 00:00 and December to January."""
    angles = {"hour": hour(time) * math.tau / 24, "month": month(time) * math.tau / 12}
    trig_funcs = {"sin": sin, "cos": cos}
    return {
        f"{part}_{name}": func(angle)
        for part, angle in angles.items()
        for name, func in trig_funcs.items()
    }
