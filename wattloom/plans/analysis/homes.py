"""Jobs that compare consumption across homes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, first, hour, lit, to_date

from wattloom.models.clusters import k_means
from wattloom.models.effects import fit_effects
from wattloom.models.linear import DEFAULT_PENALTY
from wattloom.operators.homes import build_home_lookup, compute_home_totals
from wattloom.operators.neighbours import nearest_neighbours
from wattloom.operators.readings import labelled, filter_valid_readings
from wattloom.schemas import LABEL_COL, TIME_COL
from wattloom.sources.inputs import read_input, read_inputs
from wattloom.sources.outputs import OutputStore
from wattloom.sources.staging import create_df_from_rows, stage

# Home similarity features, scaled so that one unit of each is about equally important.
PROFILE_FEATURES = {
    "size": "n_rooms",
    "area": "floorarea / 100",
    "people": "num_residents",
    "equipment": "num_electric_appliances / 3",
}


def home_and_day_effects(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Estimate home effects and per-location day effects, in Wh relative to the overall mean.

    Controlling for the day makes homes metered in different seasons comparable.
    """
    tables = read_inputs(spark, input_dir, "readings", "homes")
    location_lookup = build_home_lookup(
        tables["homes"].where("location IS NOT NULL"), "location"
    )
    readings = location_lookup.attach(
        filter_valid_readings(tables["readings"]), "inner"
    ).withColumn("day", to_date(TIME_COL))
    home_day_effects, accuracy = fit_effects(readings, penalty)
    OutputStore(spark, output_dir, "home_and_day_effects").report(
        "accuracy", **accuracy.facts()
    )

    def aggregate_effects(kind: str, key: str) -> DataFrame:
        agg_exprs = (
            F.sum("n").alias("n_readings"),
            first(f"{kind}_effect").alias("effect"),
        )
        return home_day_effects.groupBy(lit(kind).alias("kind"), "location", key).agg(
            *agg_exprs
        )

    effects = aggregate_effects("home", "homeid").unionByName(
        aggregate_effects("day", "day"), allowMissingColumns=True
    )
    return effects.select("kind", "location", "homeid", "day", "n_readings", "effect")


def load_shape_clusters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_clusters: int = 4,
) -> DataFrame:
    """Cluster homes by normalised load shape (each hour's share of daily consumption) and write the centroids."""
    load_shapes = (
        filter_valid_readings(read_input(spark, input_dir, "readings"))
        .groupBy("homeid", hour(TIME_COL).alias("hour"))
        .agg(avg(LABEL_COL).alias("mean"))
        .groupBy("homeid")
        .agg(F.expr("sort_array(collect_list(struct(hour, mean))).mean AS means"))
        .withColumn(
            "total", F.expr("aggregate(means, 0D, (total, mean) -> total + mean)")
        )
        .where("size(means) = 24 AND total > 0")
        .selectExpr("homeid", "transform(means, mean -> mean / total) AS shape")
    )
    assignments, centroids = k_means(load_shapes, "homeid", "shape", 24, n_clusters)
    centroids_df = create_df_from_rows(
        spark, enumerate(centroids.tolist()), "cluster int, centre array<double>"
    )
    OutputStore(spark, output_dir, "load_shape_clusters").write("centres", centroids_df)
    return assignments


def similar_metered_homes(
    spark: SparkSession, input_dir: str, n_neighbours: int = 5
) -> DataFrame:
    """Return each unmetered home's most similar metered homes in the same location, with their mean consumption."""
    tables = read_inputs(
        spark, input_dir, "homes", "rooms", "persons", "appliances", "readings"
    )
    home_means = stage(
        labelled(tables["readings"])
        .groupBy("homeid")
        .agg(avg(LABEL_COL).alias("mean_wh"))
    ).table
    room_totals = (
        tables["rooms"]
        .groupBy("homeid")
        .agg(count("*").alias("n_rooms"), F.sum("floorarea").alias("floorarea"))
    )
    feature_exprs = (
        f"CAST(coalesce({expr}, 0) AS DOUBLE) AS {name}"
        for name, expr in PROFILE_FEATURES.items()
    )
    profiles = (
        tables["homes"]
        .join(room_totals, "homeid", "left")
        .join(
            compute_home_totals(tables["persons"], tables["appliances"], ages=None),
            "homeid",
            "left",
        )
        .join(home_means, "homeid", "left")
        .selectExpr(
            "homeid", "location", "mean_wh IS NOT NULL AS is_metered", *feature_exprs
        )
    )
    neighbours = nearest_neighbours(
        profiles,
        "homeid",
        "location",
        list(PROFILE_FEATURES),
        "is_metered",
        n_neighbours,
    )
    return neighbours.join(
        home_means.withColumnRenamed("homeid", "neighbour"), "neighbour"
    ).selectExpr(
        "homeid",
        "neighbour_rank",
        "neighbour AS neighbour_homeid",
        "distance",
        "mean_wh AS neighbour_mean_wh",
    )
