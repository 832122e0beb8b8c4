"""Clean and deduplicate a table that holds every revision of every reading.

Three rules apply, and their order matters:

1. Drop rows with a null value, so a null revision never overrides an older value.
2. Keep the latest revision of each reading. A null version counts as the latest, and ties
   are broken by the greatest value.
3. Drop the reading if its latest revision is out of range, without falling back to an older one.

The rules are SQL expressions so that the persistent view and the DataFrames share one definition.
Deduplication uses ``max``, which allows partial aggregation before the shuffle and also works on a stream.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.feed import READING_KEYS, WEATHER, Feed
from skyledger.functions.arrays import matching_labels
from skyledger.operators.frames import isin_null_safe, drop_null_rows
from skyledger.operators.joins import semi_join
from skyledger.scratch import materialize

# The minimum support that ``freqItems`` accepts.
_MIN_SUPPORT = 1e-4


def stage_readings(source: DataFrame, feed: Feed = WEATHER) -> DataFrame:
    """Apply all three cleaning rules and return one row per remaining reading."""
    return (
        deduplicate_readings(source, feed).filter("is_plausible").drop("is_plausible")
    )


def deduplicate_readings(source: DataFrame, feed: Feed = WEATHER) -> DataFrame:
    """Return the latest revision of each reading. ``is_plausible`` is true if it passes the range check."""
    latest_sql, version_sql = _latest_revision_sql(feed)
    latest = (
        _select_usable_rows(source, feed)
        .groupBy(*feed.grain)
        .agg(F.expr(latest_sql).alias("winner"))
    )
    return latest.select(
        *feed.grain,
        F.col("winner.value").alias(feed.staged_value),
        F.expr(version_sql).alias(feed.version),
        is_plausible(feed, "winner.value").alias("is_plausible"),
    )


def by_entity(
    source: DataFrame, num_partitions: int, feed: Feed = WEATHER
) -> DataFrame:
    """Repartition by entity, returning rows that produce the same staging output as ``source``.

    Cleaning and pivoting the result needs no further shuffle. The date is always in ``feed.day``.
    To limit skew, entities large enough to fill a partition are deduplicated first, using partial aggregation.
    """
    (hot_keys,) = source.freqItems(
        [feed.entity], max(1 / num_partitions, _MIN_SUPPORT)
    ).first()
    rows = _select_usable_rows(source, feed)
    is_hot_key = isin_null_safe(feed.entity, [None, *hot_keys])
    latest = deduplicate_readings(
        source.filter(is_hot_key), replace(feed, staged_value=feed.value)
    ).drop("is_plausible")
    return (
        rows.filter(~is_hot_key)
        .unionByName(latest)
        .repartition(num_partitions, feed.entity)
    )


def get_distinct_staged_values(
    source: DataFrame, column: str, feed: Feed = WEATHER
) -> DataFrame:
    """Return the distinct entities or days in staging without shuffling all readings.

    A value is guaranteed to be staged if any of its readings has no out-of-range revision. Only the readings
    with the minimum and maximum hash are checked. If both fail, fall back to staging that value's rows.
    """
    rows = _select_usable_rows(source, feed)
    key_hash = F.xxhash64(*feed.grain)
    invalid_hash = F.when(
        is_plausible(feed, _quote_identifier(feed.value)), None
    ).otherwise(key_hash)
    is_confirmed = ~F.min(key_hash).eqNullSafe(F.min(invalid_hash)) | ~F.max(
        key_hash
    ).eqNullSafe(F.max(invalid_hash))
    values = materialize(rows.groupBy(column).agg(is_confirmed.alias("is_sure")))
    unconfirmed = values.filter(~F.col("is_sure")).select(column)
    if unconfirmed.isEmpty():
        return values.select(column)
    staged = stage_readings(
        semi_join(rows, materialize(unconfirmed)), replace(feed, day_source=None)
    )
    return (
        values.filter("is_sure").select(column).union(staged.select(column).distinct())
    )


def staging_query(relation: str, feed: Feed = WEATHER) -> str:
    """Return the SQL equivalent of ``stage_readings`` over the given relation, for a persistent view."""
    grain_sql, (latest_sql, version_sql) = ", ".join(
        map(_quote_identifier, feed.grain)
    ), _latest_revision_sql(feed)
    return f"""
        WITH typed AS (SELECT {", ".join(_typed_columns(feed))} FROM {relation}),
        winners AS (
            SELECT {grain_sql}, {latest_sql} AS winner
            FROM typed WHERE {_usable_row_sql(feed)} GROUP BY {grain_sql}
        )
        SELECT {grain_sql}, winner.value AS {_quote_identifier(feed.staged_value)}, {version_sql} AS {_quote_identifier(feed.version)}
        FROM winners WHERE {_is_plausible_sql(feed, _quote_identifier(feed.attribute), "winner.value")}
    """


def stage_days(source: DataFrame, feed: Feed = WEATHER) -> DataFrame:
    """Clean and pivot in a single aggregation: one row per entity and day, one column per measure.

    ``has_other_readings`` flags days with a valid reading outside the measures, and ``reported``
    lists the measures present before the range check. A day whose readings all fail that check
    keeps its row so that incremental jobs can detect the deletion; use ``has_readings`` to filter
    out such days.
    """
    attribute = F.col(feed.attribute)
    revision = F.col("revision")
    latest_by_measure = [
        F.max(F.when(attribute == code, revision)).alias(name)
        for code, name in feed.measures.items()
    ]
    days = (
        _select_usable_rows(source, feed)
        .select(*feed.grain, revision_struct(feed).alias("revision"))
        .groupBy(feed.entity, feed.day)
        .agg(
            *latest_by_measure,
            F.max(F.when(attribute.isNull(), revision)).alias("uncoded"),
            F.bool_or(~attribute.isin(*feed.measures)).alias("has_other_codes"),
        )
    )

    def get_valid_value(code: str | None, revision_col: str) -> Column:
        value_sql = f"{_quote_identifier(revision_col)}.value"
        return F.expr(
            f"CASE WHEN {_is_plausible_sql(feed, _quote_literal(code), value_sql)} THEN {value_sql} END"
        )

    has_others = (
        F.coalesce("has_other_codes", F.lit(False))
        | get_valid_value(None, "uncoded").isNotNull()
    )
    is_reported = {
        code: F.col(name).isNotNull() for code, name in feed.measures.items()
    }
    return days.select(
        feed.entity,
        feed.day,
        *[
            get_valid_value(code, name).alias(name)
            for code, name in feed.measures.items()
        ],
        has_others.alias("has_other_readings"),
        matching_labels(is_reported).alias("reported"),
    )


def has_readings(feed: Feed = WEATHER) -> Column:
    """Return a predicate for ``stage_days`` rows that have at least one valid reading."""
    return F.col("has_other_readings") | F.coalesce(*feed.measures.values()).isNotNull()


def get_days_with_readings(source: DataFrame, feed: Feed = WEATHER) -> DataFrame:
    """Return the measures for each entity and day with at least one valid reading."""
    return (
        stage_days(source, feed)
        .filter(has_readings(feed))
        .select(feed.entity, feed.day, *feed.measures.values())
    )


def clean_readings(raw: DataFrame, *datatypes: str) -> DataFrame:
    """Return staged weather readings with a non-null station, date and datatype, for use in analyses.

    Pass ``datatypes`` to restrict the scan to those datatypes.
    """
    return stage_readings(_filter_complete_keys(raw, datatypes)).select(
        *READING_KEYS, F.col("reading_value").alias("value")
    )


def clean_days(raw: DataFrame, *datatypes: str) -> DataFrame:
    """Return ``clean_readings`` pivoted to one row per station and day, with one double column per measure."""
    return get_days_with_readings(
        _filter_complete_keys(raw, datatypes), replace(WEATHER, value_type="double")
    )


def revision_struct(feed: Feed = WEATHER) -> Column:
    """Return a struct with a row's ``version`` and ``value`` that sorts highest for the latest revision."""
    return F.expr(_revision_struct_sql(feed))


def is_plausible(feed: Feed, value_sql: str) -> Column:
    """Return the range check (rule 3) for the given value field.

    The result is null for an out-of-range reading with a null attribute. The limit may apply to
    such a reading, so it is dropped too.
    """
    return F.expr(_is_plausible_sql(feed, _quote_identifier(feed.attribute), value_sql))


def _filter_complete_keys(raw: DataFrame, datatypes: tuple[str, ...]) -> DataFrame:
    rows = drop_null_rows(raw, [*READING_KEYS, "value"])
    return rows.filter(F.col("datatype").isin(*datatypes)) if datatypes else rows


def _select_usable_rows(source: DataFrame, feed: Feed) -> DataFrame:
    return source.selectExpr(*_typed_columns(feed)).filter(_usable_row_sql(feed))


def _typed_columns(feed: Feed) -> list[str]:
    return [
        _quote_identifier(feed.entity),
        f"CAST({_quote_identifier(feed.day_source or feed.day)} AS date) AS {_quote_identifier(feed.day)}",
        _quote_identifier(feed.attribute),
        f"CAST({_quote_identifier(feed.value)} AS {feed.value_type}) AS {_quote_identifier(feed.value)}",
        f"CAST({_quote_identifier(feed.version)} AS {feed.version_type}) AS {_quote_identifier(feed.version)}",
    ]


def _usable_row_sql(feed: Feed) -> str:
    conditions = [f"{_quote_identifier(feed.value)} IS NOT NULL"]
    if feed.complete_rows_only:
        conditions += [
            f"{_quote_identifier(column)} IS NOT NULL"
            for column in [*feed.grain, feed.version]
        ]
    if feed.value_type in ("float", "double"):
        # Spark orders NaN above infinity, so this excludes both.
        conditions.append(f"abs({_quote_identifier(feed.value)}) < double('Infinity')")
    return " AND ".join(conditions)


def _latest_revision_sql(feed: Feed) -> tuple[str, str]:
    """Return the SQL aggregate for a reading's latest revision (``winner``) and the expression for its version.

    Date versions are shuffled as offsets from the reading's day, which sort the same and compress far better.
    """
    if feed.version_type != "date":
        return f"max({_revision_struct_sql(feed)})", "winner.version"
    base_date = f"coalesce({_quote_identifier(feed.day)}, DATE '1970-01-01')"
    day_offset = f"datediff({_quote_identifier(feed.version)}, {base_date})"
    return (
        f"max({_revision_struct_sql(feed, day_offset)})",
        f"date_add({base_date}, winner.version)",
    )


def _revision_struct_sql(feed: Feed, version_sql: str | None = None) -> str:
    version_sql = version_sql or _quote_identifier(feed.version)
    value_sql = _quote_identifier(feed.value)
    return f"named_struct('is_undated', {version_sql} IS NULL, 'version', {version_sql}, 'value', {value_sql})"


def _is_plausible_sql(feed: Feed, attribute_sql: str, value_sql: str) -> str:
    if not feed.limited:
        return "true"
    limited_codes = ", ".join(map(_quote_literal, feed.limited))
    return f"({attribute_sql} NOT IN ({limited_codes}) OR abs({value_sql}) <= {feed.limit})"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str | None) -> str:
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
