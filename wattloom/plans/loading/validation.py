"""Validate raw readings before downstream processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wattloom.functions.times import parse_time
from wattloom.operators.enrich import SideTables
from wattloom.operators.lookup import stage_if_shuffled
from wattloom.schemas import LABEL_COL, ROOM_KEY, TIME_COL
from wattloom.session import run_concurrently
from wattloom.sources.inputs import read_inputs
from wattloom.sources.outputs import OutputStore

# Order matters: the first matching condition determines the rejection reason.
CHECKS = {
    "bad_time": "parsed_time IS NULL",
    "missing_key": "homeid IS NULL OR roomid IS NULL OR type IS NULL",
    "unknown_home": "has_home IS NULL",
    "unknown_room": "has_room IS NULL",
    "bad_value": f"NOT coalesce(abs({LABEL_COL}) < double('inf'), false)",
    "negative_value": f"{LABEL_COL} < 0",
}


def validate_readings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each reading to either `accepted` or `quarantine`, and return the quarantined rows with their reason."""
    tables = read_inputs(spark, input_dir, "readings", "homes", "rooms")
    output = OutputStore(spark, output_dir, "validate_readings")
    side_tables = SideTables(
        {
            "homes": tables["homes"].selectExpr("homeid", "true AS has_home"),
            "rooms": tables["rooms"].selectExpr(*ROOM_KEY, "true AS has_room"),
        }
    )
    columns = tables["readings"].columns
    reason = expr(
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{name}'" for name, condition in CHECKS.items()
        )
        + " END"
    )
    df = tables["readings"].withColumn("parsed_time", parse_time(TIME_COL))
    checked_df = stage_if_shuffled(
        side_tables.with_dwelling(df).withColumn("reason", reason),
        side_tables.homes,
        side_tables.rooms,
    )
    accepted_df = (
        checked_df.where("reason IS NULL")
        .withColumn(TIME_COL, col("parsed_time"))
        .select(*columns)
    )
    rejected_df = checked_df.where("reason IS NOT NULL").select(*columns, "reason")
    reason_metrics = {name: expr(f"count_if(reason = '{name}')") for name in CHECKS}

    (_, accepted_counts), (quarantine_df, counts) = run_concurrently(
        spark,
        lambda: output.write_with("accepted", accepted_df),
        lambda: output.write_with("quarantine", rejected_df, **reason_metrics),
    )
    output.report(
        "validation",
        n_accepted=accepted_counts["n_rows"],
        n_quarantined=counts.pop("n_rows"),
        **counts,
    )
    return quarantine_df
