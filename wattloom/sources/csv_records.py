"""Parallel CSV reader with support for multiline quoted fields.

Spark's reader cannot split a file in multiline mode. This reader scans each split as plain lines and tracks the quote
state for both possible initial states. A prefix scan over the per-split summaries then resolves each split's actual
initial state and record offset. Each task reassembles its own records, so only records that cross a split or batch
boundary are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bit_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    get,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    max_by,
    octet_length,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wattloom.functions.csv_text import has_unclosed_quote, split_leniently
from wattloom.operators.lookup import Lookup
from wattloom.operators.ranks import with_running_counts
from wattloom.sources.checks import InputError
from wattloom.sources.files import Files
from wattloom.sources.quote_scan import (
    FLIPS,
    KEEPS,
    SCAN_SCHEMA,
    join_neighbours,
    scan_splits,
)
from wattloom.sources.staging import stage, stage_columnar, stage_with_metrics

RECORD_NO = "record_no"
# A record must fit in one task. Larger records are rejected; they are usually caused by two stray quotes far apart.
MAX_RECORD_BYTES = 256 * 2**20

_SPLIT_KEY = ("file", "start")
# A fragment is one or more consecutive lines of a record. It is a complete record if `opens` and `closes` are true.
_FRAGMENT_COLUMNS = (
    *_SPLIT_KEY,
    "line_no",
    "place",
    RECORD_NO,
    "opens",
    "closes",
    "value",
)


@dataclass(frozen=True)
class CsvRecords:
    """Parsed CSV data: the header's `names`, and `cells` with `record_no` and string fields `_0`, `_1`, etc."""

    names: list[str]
    cells: DataFrame


def read_records(spark: SparkSession, path: str, separator: str = ",") -> CsvRecords:
    """Read a UTF-8 file, or a directory of files with the same header, numbering records from 1 in path order.

    Line endings may be LF or CRLF, or CR throughout. Lines between records that contain only spaces and tabs are
    skipped. Quoted fields are preserved verbatim. A quote that does not start a field is treated as a literal, and
    missing trailing fields are null. A record with too many fields or an unclosed quote raises `InputError`.
    """
    if len(separator) != 1 or separator in '"\r\n':
        raise ValueError(f"{separator!r} cannot separate fields")
    temp_fs = Files(spark)
    line_end = _detect_line_separator(spark, path)
    try:
        # Materialize the lines, because a second scan of the files might use different split boundaries.
        lines_df = stage_columnar(
            _scan_quote_states(spark.read.text(path, lineSep=line_end), separator),
            files=temp_fs,
        )
        split_offsets, is_multiline = _compute_split_offsets(lines_df)
        lines_df = _assign_record_numbers(lines_df, split_offsets)
        fields = split_leniently(_strip_carriage_return(col("value")), separator)
        # The first predicate is implied by the second, but it can be pushed down to skip nearly all lines.
        headers_df = lines_df.where(
            "(n_if_outside <= 1 OR n_if_within <= 1) AND place = 0"
        ).select(*_FRAGMENT_COLUMNS)
        fragments_df = lines_df.where("place > 0").select(*_FRAGMENT_COLUMNS)
        if is_multiline:
            headers_df = _group_record_fragments(headers_df, line_end)
            fragments_df = fragments_df.mapInArrow(
                partial(join_neighbours, line_end=line_end), fragments_df.schema
            )
        names = _resolve_header(headers_df.select("file", fields.alias("fields")))
        records_df, incomplete_df = _stage_complete_records(
            fragments_df, fields, len(names)
        )
        if incomplete_df is not None:
            records_df = records_df.union(
                _stage_complete_records(
                    _group_record_fragments(incomplete_df, line_end), fields, len(names)
                )[0]
            )
        return CsvRecords(names, records_df)
    finally:
        temp_fs.remove_temporary_folders()


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return CR if the first file starts with uncompressed text that has only CR line endings, otherwise LF."""
    first_file = min(spark.read.text(path).inputFiles(), default=None)
    sample = (
        Files(spark)
        .first_bytes(unquote(first_file), 2**20)
        .decode(errors="replace")[:-1]
        if first_file
        else ""
    )
    return (
        "\r"
        if "\r" in sample and not {"\n", "\N{REPLACEMENT CHARACTER}"} & set(sample)
        else "\n"
    )


def _scan_quote_states(scan_df: DataFrame, separator: str) -> DataFrame:
    line = col("value")
    whitespace = " \t\r".replace(separator, "")
    end_states = (
        has_unclosed_quote(text, separator).cast("int")
        for text in (line, concat(lit('"'), line))
    )
    transition = when(
        line.contains('"'), next(end_states) + 2 * next(end_states)
    ).otherwise(KEEPS)
    metadata_cols = (
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
    )
    lines_df = scan_df.selectExpr(
        "value", *metadata_cols, "monotonically_increasing_id() AS line_no"
    )
    lines_df = lines_df.withColumn("is_blank", line.rlike(rf"^[{whitespace}]*+\z"))
    scan_udf = arrow_udf(scan_splits, SCAN_SCHEMA).asNondeterministic()
    states_df = lines_df.withColumn(
        "scan", scan_udf(xxhash64(*_SPLIT_KEY), transition, "is_blank")
    )
    return states_df.select(*lines_df.columns, "scan.*")


def _compute_split_offsets(lines_df: DataFrame) -> tuple[Lookup, bool]:
    """Return a lookup of each split's initial `state` and record offsets, and whether any record is multiline."""
    last_values = (
        max_by(name, "line_no").alias(name)
        for name in ("after", "n_if_outside", "n_if_within")
    )
    window = Window.partitionBy("file").orderBy("start")
    transition = col("after")
    last_reset = last(
        when(~transition.isin(FLIPS, KEEPS), transition + col("n_flips")),
        ignorenulls=True,
    ).over(window)
    splits_df = (
        lines_df.groupBy(*_SPLIT_KEY)
        .agg(*last_values, bit_or("after").alias("ever_within"))
        .withColumn("n_flips", count_if(transition == FLIPS).over(window))
        .withColumn(
            "last_state", ((zeroifnull(last_reset) + col("n_flips")) % 2).cast("int")
        )
        .withColumns(
            {
                "state": lag("last_state", 1, 0).over(window),
                "next": lead("start").over(window),
            }
        )
        .withColumn("n", expr("IF(state = 0, n_if_outside, n_if_within)"))
        .withColumn("n_in_file", F.sum("n").over(window) - col("n"))
        .withColumn("n_headers", expr("int(n_in_file = 0 AND n > 0)"))
    )
    splits_df, metrics = stage_with_metrics(
        splits_df.selectExpr("*", "n - n_headers AS n_data", "0 AS everything"),
        unclosed=expr(
            "coalesce(min(IF(next IS NULL AND last_state = 1, file, NULL)), '')"
        ),
        spans_lines=expr("count_if(getbit(ever_within, state) = 1) > 0"),
    )
    if metrics["unclosed"]:
        raise InputError(f"{metrics['unclosed']} ends within a quoted field")
    counts_df = with_running_counts(splits_df, ["everything"], _SPLIT_KEY, "n_data")
    offsets_df = counts_df.selectExpr(
        *_SPLIT_KEY, "state", "n_in_file", "n_before - n_headers AS n_in_all"
    )
    return Lookup.of(offsets_df, *_SPLIT_KEY), metrics["spans_lines"]


def _assign_record_numbers(lines_df: DataFrame, split_offsets: Lookup) -> DataFrame:
    """Add the record number and per-file index (`place`, 0 for the header), dropping blank lines between records."""
    n_started = expr("IF(state = 0, n_if_outside, n_if_within)")
    index_cols = {
        "place": col("n_in_file") + n_started - 1,
        RECORD_NO: col("n_in_all") + n_started,
    }
    boundary_cols = {
        "opens": expr("getbit(before, state) = 0"),
        "closes": expr("getbit(after, state) = 0"),
    }
    return (
        split_offsets.attach(lines_df)
        .withColumns(index_cols | boundary_cols)
        .where("NOT (opens AND is_blank)")
    )


def _strip_carriage_return(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _first_matching_record(condition: Column) -> Column:
    """Build an aggregate giving the index and file of the first matching record, or an empty string if none match."""
    first_match = F.min(when(condition, struct("file", "place")))
    return concat_ws(" of ", first_match["place"].cast("string"), first_match["file"])


def _raise_if_oversized(record_location: str) -> None:
    if record_location:
        raise InputError(f"record {record_location} has over {MAX_RECORD_BYTES} bytes")


def _group_record_fragments(fragments_df: DataFrame, line_end: str) -> DataFrame:
    """Reassemble records from their fragments, after checking that each record fits in one task."""
    staged = stage(fragments_df)
    by_record = staged.table.groupBy(RECORD_NO, "place", "file")
    if staged.n_bytes > MAX_RECORD_BYTES:
        sizes_df = by_record.agg(expr("sum(octet_length(value) + 1) AS n_bytes"))
        _raise_if_oversized(
            sizes_df.agg(
                _first_matching_record(col("n_bytes") > MAX_RECORD_BYTES)
            ).first()[0]
        )
    sorted_values = sort_array(collect_list(struct("start", "line_no", "value")))[
        "value"
    ]
    records_df = by_record.agg(array_join(sorted_values, line_end).alias("value"))
    return records_df.selectExpr("*", "true AS opens", "true AS closes")


def _resolve_header(headers_df: DataFrame) -> list[str]:
    distinct_df = headers_df.groupBy(
        expr("transform(fields, name -> lower(name))")
    ).agg(F.min(struct("file", "fields")))
    headers = [header for _, header in distinct_df.take(2)]
    if len(headers) > 1:
        raise InputError(
            f"{headers[0]['file']} and {headers[1]['file']} have different headers"
        )
    return headers[0]["fields"] if headers else []


def _stage_complete_records(
    fragments_df: DataFrame, fields: Column, n_columns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Parse and stage complete records in one pass. Return them and the remaining fragments (None if none remain)."""
    is_complete = col("opens") & col("closes")
    observation = Observation()
    payload_cols = {
        "fields": when(is_complete, fields),
        "piece": when(~is_complete, struct(*fragments_df.columns)),
    }
    observed_df = fragments_df.withColumns(payload_cols).observe(
        observation,
        _first_matching_record(octet_length("value") >= MAX_RECORD_BYTES).alias(
            "endless"
        ),
        _first_matching_record(size("fields") > n_columns).alias("too_long"),
        count_if(~is_complete).alias("n_left_over"),
    )
    field_cols = {f"_{i}": get("fields", i) for i in range(n_columns)}
    staged_df = stage_columnar(
        observed_df.withColumns(field_cols).select(
            RECORD_NO, *field_cols, is_complete.alias("is_whole"), "piece"
        )
    )
    _raise_if_oversized(observation.get["endless"])
    if observation.get["too_long"]:
        raise InputError(
            f"record {observation.get['too_long']} has more fields than the header's {n_columns}"
        )
    incomplete_df = (
        staged_df.where("NOT is_whole").select("piece.*")
        if observation.get["n_left_over"]
        else None
    )
    return staged_df.where("is_whole").select(RECORD_NO, *field_cols), incomplete_df
