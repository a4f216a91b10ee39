"""Cluster alerts that are adjacent in space and time into suspected outbreaks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    min_by,
    monotonically_increasing_id,
    struct,
)

from surveil.operators.graph import connected_components
from surveil.plans.outbreaks.weekly import weekly_excess_alerts
from surveil.sources.extracts import read_table
from surveil.sources.scratch import checkpoint


def symmetrize_neighbors(neighbors: DataFrame) -> DataFrame:
    """Return distinct county adjacency edges in both directions, excluding self-loops."""
    edges = neighbors.select("county_fips", "neighbor_fips").filter(
        "county_fips != neighbor_fips"
    )
    return edges.union(edges.select("neighbor_fips", "county_fips")).distinct()


def cluster_alerts(alerts: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return one row per connected component of alerts in adjacent counties and weeks.

    Edges are built by expanding each alert to its few adjacent county-weeks and joining those back to the alerts.
    """
    alerts = checkpoint(alerts.withColumn("node", monotonically_increasing_id()))
    join_keys = ["condition_name", "county_fips", "week_start"]
    week = col("week_start")
    next_week = date_add(week, 7)
    same_county = alerts.select("node", "condition_name", "county_fips", next_week)
    cross_county = alerts.join(symmetrize_neighbors(neighbors), "county_fips").select(
        "node", "condition_name", "neighbor_fips", explode(array(week, next_week))
    )
    edges = (
        same_county.union(cross_county)
        .toDF("touching", *join_keys)
        .join(alerts, join_keys)
        .select("touching", "node")
    )

    labeled = alerts.join(connected_components(edges), "node", "left")
    clusters = labeled.groupBy(
        "condition_name", coalesce("component", "node").alias("cluster")
    ).agg(
        F.min(week).alias("first_week"),
        min_by("county_fips", struct(week, "county_fips")).alias("first_county"),
        F.max(week).alias("last_week"),
        count("*").alias("n_alerts"),
        count_distinct("county_fips").alias("n_counties"),
        F.sum("case_count").alias("total_cases"),
    )
    return clusters.drop("cluster")


def alert_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group weekly alerts in neighboring counties and adjacent weeks into suspected outbreaks."""
    return cluster_alerts(
        weekly_excess_alerts(spark, data_dir),
        read_table(spark, data_dir, "county_neighbors"),
    )
