"""Infer the datetime format of a column from its values.

Each value is normalised to a *shape*, such as `00/00/0000 0:00 AM`, plus the ranges of its first three numbers.
Spark counts these in one pass. Each candidate pattern is then scored by the number of values it matches, so a single
day above 12 disambiguates day and month order, while a few malformed values do not affect the result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from enum import IntEnum
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)

from wattloom.functions.sql_text import quoted
from wattloom.functions.times import UTC_OFFSET_PATTERN, WEEKDAY_PATTERN

# Applied after digits are replaced with 0: map time zones, fractions, weekdays, ordinals and words to canonical tokens.
_SHAPE_NORMALISATION_RULES = (
    (
        rf"((?::00?|T0{{2,6}})(?:[.,]0+)?(?: ?[APap][Mm])? ?){UTC_OFFSET_PATTERN}(?=(?: 0000)?\z)",
        "$1Z",
    ),
    (r"(0:00?[.,])0+", "$1f"),
    (f"^( *){WEEKDAY_PATTERN}", "$1E"),
    ("(?i)(?<=0)(?:st|nd|rd|th)(?![a-z])", "o"),
    ("(?i)(?<=[0 ])[AP]M", "AM"),
    ("[A-Za-z]{4,}", "wwww"),
    ("(?<!w)[A-Za-z]{3}(?!w)", "www"),
)
_DATE_FIELD_NAMES = ("first", "second", "third")
_FIRST, _SECOND, _THIRD = (
    f"(?P<{name}>0{{4}}|00?o?|w{{3,4}})" for name in _DATE_FIELD_NAMES
)
_TIME_OF_DAY_REGEX = "(?P<clock>(?P<digits>00?:00?(?::00?)?|0{6}|0{4}|00?)(?:(?P<point>[.,])f)?(?P<half> ?AM)?(?P<zone> ?Z)?)"
_DATE_REGEXES = (
    "(?P<packed>0{8})",
    f"(?=0+w){_FIRST}{_SECOND}{_THIRD}",
    *(
        f"{_FIRST}{sep}{_SECOND}(?:{sep}|, ){_THIRD}"
        for sep in ("-", "/", r"\.", "  ?")
    ),
)
# Supported layouts: time of day after the date, before the date or before the year; or only a year and month.
_LAYOUT_REGEXES = tuple(
    f" {{0,2}}(?:E,?  ?)?{layout}(?:(?<!Z)  ?)?"
    for layout in (
        *(
            f"{date}(?:(?:[T_:]|,?  ?|(?<=0{{8}})(?=0{{4}})){_TIME_OF_DAY_REGEX})?"
            for date in _DATE_REGEXES
        ),
        *(f"(?=00?:){_TIME_OF_DAY_REGEX}(?<!Z),?  ?{date}" for date in _DATE_REGEXES),
        f"{_FIRST}  ?{_SECOND}  ?(?=00?:){_TIME_OF_DAY_REGEX} (?=0{{4}}){_THIRD}",
        f"(?=.*0{{4}}){_FIRST}[-/ ]{_SECOND}",
    )
)
# Matches any supported shape. The set is finite, which bounds what the driver collects even for malformed data.
_ANY_LAYOUT_REGEX = re.sub(r"\?P<\w+>", "?:", rf"^(?:{'|'.join(_LAYOUT_REGEXES)})\z")
_DATE_NUMBER_REGEX = "(?:^ *[0-9]{1,2}:[0-9:.,]++[^0-9]*+)?+([0-9]+)"
_LAST_MONTH, _LAST_DAY = 12, 31
# Supported date field orders, listed by precedence for ambiguous values.
_DATE_ORDERS = ("dMy", "Mdy", "yMd")
_ORDINAL_SUFFIX_PATTERN = "['st']['nd']['rd']['th']"


class _Padding(IntEnum):
    """Which fields of a pattern must be zero-padded to two digits. `NONE` also allows space padding."""

    ALL = 0
    MINUTES_AND_SECONDS = 1
    NONE = 2


def infer_time_formats(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return the `parse_time` pattern matching the most values in each string column, or None if nothing matches.

    Supports year-month values and dates in three field orders, with or without padding, separators, ordinals and
    English month and weekday names; 12- or 24-hour times, from whole hours to fractional seconds, after or before the
    date or its year; and UTC offsets. Ties go to the strictest pattern.
    """
    if not columns:
        return {}
    casts_sql = ", ".join(f"CAST({quoted(name)} AS STRING)" for name in columns)
    values_df = df.selectExpr(
        f"posexplode(array({casts_sql})) AS (position, text)"
    ).where("length(text) < 64")
    number_exprs = (f"try_cast(get(numbers, {i}) AS INT)" for i in range(3))
    range_exprs = (
        f"IF({n} BETWEEN 1 AND {_LAST_DAY}, IF({n} > {_LAST_MONTH}, {_LAST_DAY}, 1), 99)"
        for n in number_exprs
    )
    values_df = values_df.withColumn(
        "numbers", regexp_extract_all("text", lit(_DATE_NUMBER_REGEX), 1)
    )
    shapes_df = values_df.selectExpr(
        "position", "translate(text, '123456789', '000000000') AS shape", *range_exprs
    )
    shapes_df = shapes_df.toDF("position", "shape", "first", "second", "third")
    counts_df = shapes_df.groupBy(*shapes_df.columns).count()
    for pattern, replacement in _SHAPE_NORMALISATION_RULES:
        counts_df = counts_df.withColumn(
            "shape", regexp_replace("shape", pattern, replacement)
        )
    # A filter would be pushed below the first aggregation and run once per value instead of once per shape.
    counts_df = counts_df.withColumn(
        "shape", regexp_extract("shape", _ANY_LAYOUT_REGEX, 0)
    )

    scores_by_column = [Counter() for _ in columns]
    for position, shape, *field_ranges, n_values in (
        counts_df.groupBy(*shapes_df.columns).sum("count").collect()
    ):
        scores_by_column[position].update(
            dict.fromkeys(
                _candidate_patterns(shape, field_ranges) if shape else (), n_values
            )
        )
    best = (
        min(
            scores,
            key=lambda candidate: (-scores[candidate], candidate),
            default=(None, None),
        )
        for scores in scores_by_column
    )
    return {name: pattern for name, (_, pattern) in zip(columns, best)}


def _candidate_patterns(
    shape: str, field_ranges: Sequence[int]
) -> Iterator[tuple[tuple, str]]:
    """Yield (sort key, pattern) for each pattern matching `shape`. Stricter and more common patterns sort first."""
    match = next(
        filter(None, (re.fullmatch(layout, shape) for layout in _LAYOUT_REGEXES))
    )
    groups = {name: text for name, text in match.groupdict().items() if text}
    for padding, (rank, order) in product(_Padding, enumerate(_DATE_ORDERS)):
        choices = (
            {"packed": ["yyyyMMdd"]}
            if "packed" in groups
            else _date_field_patterns(groups, order, field_ranges, padding)
        )
        choices |= (
            {"clock": _time_of_day_patterns(groups, padding)}
            if "clock" in groups
            else {}
        )
        for combination in product(*choices.values()):
            pattern = _substitute_groups(match, dict(zip(choices, combination)))
            pattern = (
                re.sub("(?<=[^ ])  ?(?=[dHhM])", " [ ]", pattern)
                if padding == _Padding.NONE
                else pattern
            )
            yield (rank, padding, len(pattern)), pattern


def _substitute_groups(match: re.Match, replacements: Mapping[str, str]) -> str:
    """Build a datetime pattern by replacing the named groups of a matched shape."""
    parts = [{"E": "EEE", "T": "'T'"}.get(char, char) for char in match.string]
    for name in sorted(replacements, key=match.start, reverse=True):
        parts[slice(*match.span(name))] = [replacements[name]]
    return "".join(parts)


def _date_field_patterns(
    groups: Mapping[str, str],
    order: str,
    field_ranges: Sequence[int],
    padding: _Padding,
) -> dict[str, list]:
    """Return the candidate patterns for each date field under `order`, with an empty list for incompatible fields."""
    choices = {}
    field_ranges = iter(field_ranges)
    width = 2 if padding == _Padding.ALL else 1
    for name, symbol in zip(
        _DATE_FIELD_NAMES, order if "third" in groups else order.replace("d", "")
    ):
        token, is_ordinal, _ = groups[name].partition("o")
        if token[0] == "w":
            # A three-letter month can also be a full name ("May").
            is_valid = symbol == "M"
            patterns = sorted({"M" * len(token), "MMMM"})
        elif symbol == "y":
            next(field_ranges)
            is_valid = len(token) > 1
            patterns = ["y" * len(token)]
        else:
            is_valid = (
                next(field_ranges) <= (_LAST_MONTH if symbol == "M" else _LAST_DAY)
                and width <= len(token) <= 2
            )
            patterns = [symbol * width + (is_ordinal and _ORDINAL_SUFFIX_PATTERN)]
        choices[name] = (
            patterns if is_valid and (symbol == "d" or not is_ordinal) else []
        )
    return choices


def _time_of_day_patterns(groups: Mapping[str, str], padding: _Padding) -> list[str]:
    """Return patterns for a time of day and its zone. Fractional seconds are optional, as zero is often omitted."""
    digits, decimal_sep, am_pm, zone = (
        groups.get(name, "") for name in ("digits", "point", "half", "zone")
    )
    tokens = re.findall("00?", digits)
    colon = ":" * (":" in digits)
    padding = _Padding.ALL if len(tokens) > 1 and not colon else padding
    hour_width = 1 + (padding == _Padding.ALL)
    minute_second_width = 1 + (padding != _Padding.NONE)
    field_patterns = [
        ("h" if am_pm else "H") * hour_width,
        "m" * minute_second_width,
        "s" * minute_second_width,
    ][: len(tokens)]
    if any(len(token) < len(pattern) for token, pattern in zip(tokens, field_patterns)):
        return []
    decimal_seps = [decimal_sep] if decimal_sep or len(tokens) < 3 else ["", ".", ","]
    suffix = am_pm.replace("AM", "a") + zone.replace("Z", "XXX")
    return [
        colon.join(field_patterns) + (sep and f"[{sep}{'S' * 9}]") + suffix
        for sep in decimal_seps
    ]
