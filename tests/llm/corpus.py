"""Small synthetic corpora with edge cases, and helpers for comparing results."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from wattloom.sources.staging import create_df_from_rows

SYLLABLES = "ka lo mi ru te sa no vi pe du é ß 漢".split()
# Column names the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key result _result intervals hits latest_hits spans start end bucket node copy score terms blocks is_content "
    "anchors piece_ids n_removed kept_text label original row _salt"
).split()


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts; null, extreme and duplicate ids; and duplicate rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, "x"),
        (904, random_text(904, 60_000)),
        (905, random_text(905, 80)),
        (905, random_text(905, 80)),
        (906, random_text(906, 80)),
        (906, random_text(907, 80)),
        (None, random_text(908, 80)),
        (None, random_text(907, 80) + " tail"),
        (None, None),
        (2**63 - 1, "nul \0\0 byte 😀 " + random_text(909, 70)),
        (-(2**63), random_text(909, 70)),
    ]


def documents(spark, rows, n_partitions: int = 3) -> DataFrame:
    return create_df_from_rows(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )


def with_clashing_columns(table: DataFrame) -> DataFrame:
    return table.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
        | {"a.b": create_map(lit(1), lit(2))}
    )


def row_multiset(table: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples, recursively converting lists to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(map(to_hashable, table.select(*columns).collect()))


def positions_to_intervals(positions: set[int]) -> tuple[tuple[int, int], ...]:
    """Merge a set of positions into maximal half-open intervals."""
    starts, ends = (
        sorted(pos for pos in positions if pos + offset not in positions)
        for offset in (-1, 1)
    )
    return tuple((start, end + 1) for start, end in zip(starts, ends))


def find_repeated_positions(sequences: list, width: int) -> list[set[int]]:
    """Find, by brute force, the positions in each sequence covered by a window that occurs more than once."""
    windows = [
        [seq[i : i + width] for i in range(len(seq) - width + 1)] for seq in sequences
    ]
    counts = Counter(window for seq_windows in windows for window in seq_windows)
    repeated_starts = (
        [i for i, window in enumerate(seq_windows) if counts[window] > 1]
        for seq_windows in windows
    )
    return [
        {start + offset for start in starts for offset in range(width)}
        for starts in repeated_starts
    ]


def get_executed_plan(table: DataFrame) -> str:
    return table._jdf.queryExecution().executedPlan().toString()
