"""The star schema over a feed's staged readings, and the data quality checks for each layer."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.feed import READING_KEYS, WEATHER, Feed
from skyledger.functions.keys import dimension_key, surrogate_key
from skyledger.models.staging import stage_readings, get_days_with_readings
from skyledger.operators.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationships,
    Unique,
    UniqueCombination,
    UniqueDigest,
)
from skyledger.operators.dimensions import date_dimension, entity_dimension
from skyledger.operators.joins import look_up

SOURCE = "raw_observations"
STAGING = "stg_observations"
CALENDAR = "dim_date"
FACT = "fct_observations"


@dataclass(frozen=True)
class Model:
    """A named DataFrame and the data quality checks it must pass."""

    name: str
    rows: DataFrame
    checks: Sequence[Check]


def fact(source: DataFrame, feed: Feed = WEATHER) -> DataFrame:
    """Build the warehouse fact table: wide if the feed has measures, otherwise one keyed row per staged reading.

    A wide table has one row per entity and day, and a day with none of the measures has nulls in
    every measure column. Both formats need a single shuffle, including cleaning.
    """
    return with_surrogate_keys(fact_rows(source, feed), feed)


def fact_rows(source: DataFrame, feed: Feed = WEATHER) -> DataFrame:
    """Build the warehouse fact rows without surrogate keys."""
    if feed.measures:
        return get_days_with_readings(source, feed)
    return stage_readings(source, feed).select(*feed.grain, feed.staged_value)


def with_surrogate_keys(
    df: DataFrame, feed: Feed = WEATHER, grain: Sequence[str] | None = None
) -> DataFrame:
    """Prepend the observation, entity and date surrogate keys. ``grain`` defaults to that of ``fact_rows``."""
    grain = grain or ([feed.entity, feed.day] if feed.measures else feed.grain)
    return df.select(
        surrogate_key(*grain).alias("observation_key"),
        dimension_key(feed.entity).alias(feed.entity_key),
        dimension_key(feed.day).alias("date_key"),
        "*",
    )


def build_lake_fact(readings: DataFrame) -> DataFrame:
    """Build the lake's long-format fact table, which references stations and dates by foreign key only."""
    return with_surrogate_keys(readings, grain=READING_KEYS).select(
        "observation_key", "date_key", "station_key", "datatype", "value"
    )


def dimensions(df: DataFrame, feed: Feed, padded_names: bool) -> dict[str, DataFrame]:
    """Build the entity and date dimensions from ``df``, keyed by table name."""
    return {
        feed.entity_dimension: entity_dimension(df, feed.entity, feed.entity_key),
        CALENDAR: date_dimension(df, feed.day, padded_names),
    }


def join_dimensions(star: dict[str, DataFrame], feed: Feed = WEATHER) -> DataFrame:
    """Join a fact table to its dimensions to resolve foreign keys to entities and dates."""
    with_entity = look_up(
        star[FACT], star[feed.entity_dimension], feed.entity_key, feed.entity
    )
    return look_up(with_entity, star[CALENDAR], "date_key", "date_day", "day_name")


def upstream_layers(
    source: DataFrame, feed: Feed, staging: DataFrame | None = None
) -> list[list[Model]]:
    """Return the source layer followed by the staging layer, reusing ``staging`` if provided."""
    source_layer = [
        Model(SOURCE, source, [NotNull(column) for column in feed.required])
    ]
    return [
        source_layer,
        staging_layer(
            stage_readings(source, feed) if staging is None else staging, feed
        ),
    ]


def staging_layer(staging: DataFrame, feed: Feed) -> list[Model]:
    checks: list[Check] = [
        NotNull(column) for column in [*feed.grain, feed.staged_value]
    ]
    if feed.measures:
        checks.append(AcceptedValues(feed.attribute, list(feed.measures)))
    return [Model(STAGING, staging, [*checks, UniqueCombination(feed.grain)])]


def star_layers(star: dict[str, DataFrame], feed: Feed) -> list[list[Model]]:
    """Return the dimension layer followed by the fact layer."""
    dim_entity = star[feed.entity_dimension]
    dim_date = star[CALENDAR]
    fact_checks: list[Check] = [
        UniqueDigest("observation_key"),
        NotNull("observation_key"),
    ]
    for key, dimension in [(feed.entity_key, dim_entity), ("date_key", dim_date)]:
        fact_checks += [NotNull(key), Relationships(key, dimension)]
    dimension_layer = [
        Model(
            feed.entity_dimension,
            dim_entity,
            _primary_key_checks(feed.entity_key, feed.entity),
        ),
        Model(CALENDAR, dim_date, _primary_key_checks("date_key", "date_day")),
    ]
    return [dimension_layer, [Model(FACT, star[FACT], fact_checks)]]


def _primary_key_checks(*columns: str) -> list[Check]:
    return [check(column) for column in columns for check in (Unique, NotNull)]
