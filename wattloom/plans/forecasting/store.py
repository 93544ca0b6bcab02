"""Materialise the side tables once in a store and reuse it across scoring runs."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, trunc, zeroifnull

from wattloom.features.physics import SIDE_INPUTS
from wattloom.functions.times import nearest_epoch_hour, parse_time
from wattloom.models.consumption import ConsumptionModel
from wattloom.operators.enrich import SideTables
from wattloom.operators.readings import with_parsed_time
from wattloom.operators.side_store import SIDE_DATASETS, SideStore
from wattloom.operators.weather import MEASURES
from wattloom.plans.forecasting.physics import MODEL, saved_model
from wattloom.schemas import PREDICTION_COL, ROOM_KEY, TIME_COL
from wattloom.session import run_concurrently
from wattloom.sources.inputs import find_missing_inputs, read_input, read_inputs
from wattloom.sources.outputs import OutputStore
from wattloom.sources.staging import create_df_from_rows, stage_columnar

STORE_NAME = "store"
# Each run holds its own broadcasts, so memory usage grows with the number of concurrent runs.
MAX_CONCURRENT_RUNS = 2
REQUESTS_PER_FILE = 250_000

_LOG_SCHEMA = "n_rows bigint, n_homes bigint, n_rooms bigint, n_weather_hours bigint, total_wh double, max_wh double"


def get_or_create_side_store(
    output: OutputStore, input_dir: str, n_buckets: int | None = None
) -> SideStore:
    """Return the store in `output`, building it from the side tables in `input_dir` if it does not exist."""
    spark = output.spark
    if not output.has(STORE_NAME):
        missing_optional = set(
            find_missing_inputs(spark, input_dir, *SIDE_DATASETS)
        ) - set(SIDE_INPUTS)
        tables = read_inputs(
            spark,
            input_dir,
            *(name for name in SIDE_DATASETS if name not in missing_optional),
            extra=True,
        )
        with output.drafting(STORE_NAME) as staging_dir:
            SideStore.write(tables, staging_dir, n_buckets)
    return SideStore(spark, output.path(STORE_NAME))


def publish_side_store(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Aggregate, pivot and bucket the side tables into `store`, so jobs run with --side-store can skip those steps."""
    side_tables = get_or_create_side_store(
        OutputStore(spark, output_dir, "publish_side_store"), input_dir, buckets
    ).side_tables()
    lookups = {
        "homes": side_tables.homes,
        "rooms": side_tables.rooms,
        "weather": side_tables.weather,
    }
    sizes = [(name, lookup.n_rows, lookup.n_bytes) for name, lookup in lookups.items()]
    return create_df_from_rows(
        spark, sizes, "side_table string, n_rows bigint, n_bytes bigint"
    )


def scoring_run(
    output: OutputStore,
    run_name: str,
    scoring_df: DataFrame,
    store: SideStore,
    model_dir: str,
) -> dict:
    """Write predictions and a log under `runs/<run_name>` unless the run already exists, and return the log."""
    run_path = f"runs/{run_name}"
    if not output.has(run_path):
        side_tables = store.side_tables(MEASURES, scoring_df)
        with output.drafting(run_path) as staging_dir:

            def write_predictions() -> dict:
                scored = (
                    ConsumptionModel.load(output.spark, model_dir, side_tables)
                    .predict(scoring_df)
                    .select("id", PREDICTION_COL)
                )
                metrics = {
                    "total_wh": zeroifnull(F.sum(PREDICTION_COL)),
                    "max_wh": zeroifnull(F.max(PREDICTION_COL)),
                }
                return OutputStore(output.spark, staging_dir).write_with(
                    "predictions", scored, **metrics
                )[1]

            metrics, match_counts = run_concurrently(
                output.spark,
                write_predictions,
                lambda: _matches(scoring_df, side_tables, store),
            )
            output.files.write_json(
                f"{staging_dir}/log.json",
                {"n_rows": metrics["n_rows"], **match_counts, **metrics},
            )
    log = output.files.read_json(output.path(f"{run_path}/log.json"))
    return {field: log[field] for field, _ in map(str.split, _LOG_SCHEMA.split(","))}


def _matches(
    scoring_df: DataFrame, side_tables: SideTables, store: SideStore
) -> dict[str, int]:
    """Count the distinct homes, rooms and weather hours (with any non-null measure) matched by the scoring rows."""
    weather_keys = (
        with_parsed_time(scoring_df)
        .select("homeid", nearest_epoch_hour(TIME_COL).alias("weather_hour"))
        .distinct()
    )
    weather_keys = side_tables.with_location(weather_keys).drop("homeid").distinct()
    room_lookup = side_tables.rooms.only("true AS is_found")
    matched_dfs = {
        "n_homes": store.listed_homes.attach(
            scoring_df.select("homeid").distinct()
        ).where("is_listed"),
        "n_rooms": room_lookup.attach(scoring_df.select(*ROOM_KEY).distinct()).where(
            "is_found"
        ),
        "n_weather_hours": side_tables.weather.attach(weather_keys, "inner").dropna(
            how="all", subset=MEASURES
        ),
    }
    return dict(
        zip(
            matched_dfs,
            run_concurrently(
                side_tables.spark, *(df.count for df in matched_dfs.values())
            ),
        )
    )


def score_from_store(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    model_dir: str,
    run: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the scoring rows in `input_dir` as one named run, using only a published store and a saved model.

    Returns the run's match counts and prediction summary. Runs are idempotent.
    """
    scoring_df = read_input(spark, input_dir, "scoring_rows", extra=True)
    store = SideStore(spark, store_dir)
    log = scoring_run(
        OutputStore(spark, output_dir, "score_from_store"),
        run,
        scoring_df,
        store,
        model_dir,
    )
    return create_df_from_rows(
        spark, [(run, *log.values())], f"run string, {_LOG_SCHEMA}"
    )


def score_from_feature_store(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a store, train the physics model, and use both to score each calendar quarter in a separate run.

    Rows without a valid timestamp are scored in an additional run. Returns the run logs. When restarted with the
    same `output_dir`, the job reuses the store, the model and all completed runs.
    """
    output = OutputStore(spark, output_dir, "score_from_feature_store")
    requests = read_input(spark, input_dir, "scoring_rows", extra=True)

    def prepare_store_and_model() -> SideStore:
        store = get_or_create_side_store(output, input_dir)
        saved_model(output, input_dir, store.side_tables(MEASURES), None)
        return store

    requests_with_quarter = requests.withColumn(
        "quarter", trunc(to_date(parse_time(TIME_COL)), "quarter")
    )
    store, staged_requests = run_concurrently(
        spark,
        prepare_store_and_model,
        lambda: stage_columnar(
            requests_with_quarter, ["quarter"], None, REQUESTS_PER_FILE
        ),
    )

    def score_quarter(quarter: date | None) -> tuple:
        scoring_df = staged_requests.where(
            col("quarter").cast("string").eqNullSafe(quarter and str(quarter))
        ).drop("quarter")
        return (
            quarter,
            *scoring_run(
                output, str(quarter or "undated"), scoring_df, store, output.path(MODEL)
            ).values(),
        )

    runs = (
        partial(score_quarter, quarter)
        for (quarter,) in staged_requests.select("quarter").distinct().collect()
    )
    return create_df_from_rows(
        spark,
        run_concurrently(spark, *runs, at_once=MAX_CONCURRENT_RUNS),
        f"quarter date, {_LOG_SCHEMA}",
    )
