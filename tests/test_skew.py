"""Tests for skewed joins where one key has a third of the rows and the other side is too large to broadcast."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.audits.profiles import _find_duplicate_rows, find_duplicate_readings
from skyledger.feed import SLICE_KEYS
from skyledger.operators.checks import Relationships
from skyledger.operators.joins import anti_join, look_up, semi_join
from skyledger.operators.neighbours import pair_neighbour_blocks
from skyledger.session import apply_preferred_settings
from tests.builders import day
from tests.comparison import get_query_plan

# Thresholds are scaled down so that thousands of rows trigger the same plans as billions.
SMALL_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def pair_with_hot_neighbour(raw: DataFrame) -> DataFrame:
    locations_df = raw.withColumn(
        "place", F.expr("if(value = 0, 'hot', string(value))")
    )
    series_df = locations_df.selectExpr(
        "place", "date_add(observation_date, int(value % 2)) AS day", "value"
    )
    return pair_neighbour_blocks(
        series_df,
        locations_df.withColumnRenamed("station_id", "neighbour_id"),
        "place",
        [],
        "day",
    )


JOINS = {
    "look-up": lambda raw: look_up(
        raw, raw.groupBy("station_id").count(), "station_id", "count"
    ),
    "look-up before an aggregate on its key": lambda raw: (
        look_up(raw, raw.groupBy("station_id").count(), "station_id", "count")
        .groupBy("station_id")
        .sum()
    ),
    "semi join": lambda raw: semi_join(raw, raw.select(*SLICE_KEYS).distinct()),
    "anti join": lambda raw: anti_join(raw, raw.select(*SLICE_KEYS).distinct()),
    "orphan rows": lambda raw: Relationships(
        "station_id", raw.filter("value > 9")
    ).violations(raw),
    "a neighbour of many": pair_with_hot_neighbour,
}


@pytest.fixture(scope="module")
def skewed_raw(spark) -> DataFrame:
    session = apply_preferred_settings(spark.newSession())
    for key, value in SMALL_CLUSTER_CONF.items():
        session.conf.set(key, value)
    row_id = F.col("id")
    return session.range(0, 60_000, numPartitions=8).select(
        F.when(row_id % 3 == 0, "hot")
        .when(row_id > 1, row_id.cast("string"))
        .alias("station_id"),
        F.lit(day(1)).alias("observation_date"),
        F.lit("TMAX").alias("datatype"),
        row_id.alias("value"),
        F.lit(day(2)).alias("ingestion_date"),
    )


@pytest.mark.parametrize("name", JOINS)
def test_skew_join_splits_hot_key_across_tasks(skewed_raw, name):
    result_df = JOINS[name](skewed_raw)
    result_df.collect()
    assert "skew=true" in get_query_plan(result_df)


def test_finds_duplicate_readings_without_join(skewed_raw):
    result_df = find_duplicate_readings(skewed_raw)
    assert [tuple(row) for row in result_df.collect()] == [
        ("hot", day(1), "TMAX", 20_000, 20_000, 1)
    ]
    assert "Join" not in get_query_plan(result_df)


def test_only_duplicate_readings_are_aggregated_twice_regardless_of_partition(
    skewed_raw,
):
    raw = skewed_raw.union(skewed_raw.filter("value IN (1, 2)"))
    assert dict(_find_duplicate_rows(raw).groupBy("station_id").count().collect()) == {
        "hot": 20_000,
        None: 2,
        "2": 2,
    }
    assert "rows_met" in get_query_plan(find_duplicate_readings(raw)).split("Expand")[1]
