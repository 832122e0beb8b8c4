"""Exact geospatial k-nearest-neighbour search, and alignment of daily series between neighbours."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import geo
from skyledger.functions.arrays import evaluate_once
from skyledger.operators.frames import top_n_per_group, union_all
from skyledger.operators.joins import skew_join, disable_broadcast
from skyledger.scratch import materialize

# Distances are compared to the micrometre, so that floating-point error cannot break a tie.
_DISTANCE_DECIMALS = 9
_RESOLUTION_KM = 10.0**-_DISTANCE_DECIMALS
# Each level halves the grid cell size. This many levels reduce 50 km to the distance resolution.
_FINEST_LEVEL = 36
_LEVELS_PER_PASS = 6

BLOCK_DAYS = 32


def nearest_neighbours(
    locations: DataFrame, key: str, k: int, radius_km: float
) -> DataFrame:
    """Find up to ``k`` nearest neighbours of each location within a great-circle radius, excluding itself.

    ``locations`` has one row per ``key`` with a valid ``latitude`` and ``longitude``. The result has
    ``key``, ``neighbour_id``, ``rank_no`` and ``distance_km``; ties go to the smallest id.

    The cost stays near linear regardless of density. Locations at the same position share a single
    search, and each search uses a radius just large enough to guarantee enough neighbours, on a
    grid whose cell size matches that radius.
    """
    max_chord_km = geo.chord_km(radius_km)
    k_with_self = k + 1
    points = materialize(
        locations.select(
            key, geo.position(F.col("latitude"), F.col("longitude")).alias("spot")
        )
    )
    # Ties go to the smallest id, so only the first k + 1 locations at a position can be neighbours.
    eligible_points = top_n_per_group(points, ["spot"], [key], k_with_self)
    cell_size = F.lit(max_chord_km) / F.pow(2.0, "level")
    dense_cells, max_level = _find_dense_cells(eligible_points, k_with_self, cell_size)
    targets = _assign_grid_cells(eligible_points, range(max_level + 1), cell_size)
    level = F.least(
        F.floor(F.log2(max_chord_km / F.col("radius"))).cast("int"), F.lit(max_level)
    )
    probes = _cells_within_radius(
        _compute_search_radii(targets, dense_cells, max_chord_km).withColumn(
            "level", level
        ),
        cell_size,
    )

    candidates = (
        disable_broadcast(probes)
        .join(
            targets.select("level", "cell", key, F.col("spot").alias("target")),
            ["level", "cell"],
        )
        .withColumn("chord", geo.distance(F.col("spot"), F.col("target")))
        .filter(F.col("chord") <= F.col("radius"))
        .select(
            "spot",
            F.round("chord", _DISTANCE_DECIMALS).alias("chord"),
            F.col(key).alias("id"),
        )
    )
    nearest = (
        top_n_per_group(candidates, ["spot"], ["chord", "id"], k_with_self)
        .groupBy("spot")
        .agg(F.sort_array(F.collect_list(F.struct("chord", "id"))).alias("nearest"))
    )
    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate["id"] != F.col(key)), 1, k
    )
    return (
        skew_join(points, nearest, "spot")
        .select(key, F.posexplode(neighbours).alias("place", "other"))
        .select(
            key,
            F.col("other.id").alias("neighbour_id"),
            (F.col("place") + 1).cast("long").alias("rank_no"),
            geo.great_circle_km(F.col("other.chord")).alias("distance_km"),
        )
    )


def pair_neighbour_blocks(
    series: DataFrame,
    neighbours: DataFrame,
    key: str,
    group_cols: Sequence[str],
    date_col: str,
) -> DataFrame:
    """Align each daily series of ``value`` with the same series at each of its neighbours.

    Returns one row per ``key``, ``group_cols``, ``block_start`` and ``neighbour_id``, with the arrays
    ``own`` and ``other``: the values of ``BLOCK_DAYS`` consecutive days, null for missing days.
    Joining blocks shuffles far fewer rows than joining days, and a location that neighbours many
    others causes only ordinary join skew, which Spark handles by splitting partitions.
    """
    offset = F.pmod(F.unix_date(date_col), F.lit(BLOCK_DAYS))
    block_values = evaluate_once(
        F.map_from_entries(F.collect_list(F.struct(offset, "value"))),
        lambda by_offset: F.transform(
            F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1)), lambda index: by_offset[index]
        ),
    )
    blocks = series.groupBy(
        key, *group_cols, F.date_sub(date_col, offset).alias("block_start")
    ).agg(block_values.alias("own"))
    neighbour_blocks = blocks.withColumnsRenamed({key: "neighbour_id", "own": "other"})
    with_neighbour_ids = blocks.join(neighbours.select(key, "neighbour_id"), key)
    return skew_join(
        with_neighbour_ids,
        neighbour_blocks,
        ["neighbour_id", *group_cols, "block_start"],
    )


def daily_neighbour_values(
    pairs: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Explode ``pair_neighbour_blocks`` output to one row per non-null ``value``, with that day's ``neighbour_values``."""
    blocks = pairs.groupBy(*keys, "block_start").agg(
        F.first("own").alias("own"), F.collect_list("other").alias("all")
    )
    daily_structs = F.transform(
        "own",
        lambda value, offset: F.struct(
            F.date_add("block_start", offset).alias(date_col),
            value.alias("value"),
            F.array_compact(F.transform("all", lambda block: block[offset])).alias(
                "neighbour_values"
            ),
        ),
    )
    return blocks.select(*keys, F.inline(daily_structs)).filter(
        F.col("value").isNotNull()
    )


def _assign_grid_cells(
    points: DataFrame, levels: range, cell_size: Column
) -> DataFrame:
    with_levels = points.withColumn(
        "level", F.explode(F.sequence(F.lit(levels[0]), F.lit(levels[-1])))
    )
    return with_levels.withColumn("cell", geo.grid_cell(F.col("spot"), cell_size))


def _find_dense_cells(
    points: DataFrame, min_points: int, cell_size: Column
) -> tuple[DataFrame, int]:
    """Return materialized bounding boxes for cells with at least ``min_points`` points, and the finest level needed."""
    dense_batches = []
    for start_level in range(0, _FINEST_LEVEL, _LEVELS_PER_PASS):
        levels = range(start_level, start_level + _LEVELS_PER_PASS)
        cells = _assign_grid_cells(points, levels, cell_size).groupBy("level", "cell")
        boxes = cells.agg(
            F.count("*").alias("places"), *geo.bounding_box(F.col("spot"))
        )
        dense_batches.append(materialize(boxes.filter(F.col("places") >= min_points)))
        # A finer grid cannot separate points at the same position.
        splittable = dense_batches[-1].filter(F.col("low") != F.col("high"))
        (max_level,) = splittable.agg(
            F.coalesce(F.max("level") + 1, F.lit(start_level))
        ).first()
        if max_level in levels:
            break
    return union_all(dense_batches), max_level


def _compute_search_radii(
    targets: DataFrame, dense_cells: DataFrame, max_chord_km: float
) -> DataFrame:
    """Return a search ``radius`` per position that covers a dense cell's points, falling back to ``max_chord_km``."""
    position = F.col("spot")
    low = F.col("low")
    high = F.col("high")
    far_corner_distance = geo.length(
        lambda axis: F.greatest(position[axis] - low[axis], high[axis] - position[axis])
    )
    return (
        skew_join(
            targets.filter(F.col("rank_no") == 1),
            dense_cells,
            ["level", "cell"],
            "left",
        )
        .groupBy("spot")
        .agg(
            F.least(
                F.min(far_corner_distance) + _RESOLUTION_KM, F.lit(max_chord_km)
            ).alias("radius")
        )
    )


def _cells_within_radius(points: DataFrame, cell_size: Column) -> DataFrame:
    for axis in geo.AXES:
        centre = F.col("spot")[axis]
        radius = F.col("radius")
        cell_range = F.sequence(
            F.floor((centre - radius) / cell_size),
            F.floor((centre + radius) / cell_size),
        )
        points = points.withColumn(axis, F.explode(cell_range))
    return points.select("spot", "radius", "level", geo.vector(F.col).alias("cell"))
