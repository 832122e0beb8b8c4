"""Single-linkage spatial clustering that avoids comparing all nearby pairs."""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import geo
from skyledger.operators.components import connected_components
from skyledger.operators.frames import top_n_per_group, union_all
from skyledger.operators.joins import skew_join, disable_broadcast
from skyledger.scratch import materialize

# Maximum number of points per bounding box to compare directly before subdividing it.
_MAX_SAMPLE_POINTS = 16
# Linked points can be up to two cells apart on each axis. Half the offsets suffice to list each cell pair once.
_NEIGHBOUR_OFFSETS = [
    offset for offset in itertools.product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]
_CELL_PAIR_COLUMNS = ["first_home", "second_home"]


def cluster_by_distance(locations: DataFrame, key: str, radius_km: float) -> DataFrame:
    """Cluster locations transitively linked within ``radius_km``, using the smallest key as ``group_id``.

    Grid cells are small enough that all locations in a cell are linked, so only links between
    nearby cells need to be found. One pair within the radius confirms a link, and bounding boxes
    farther apart than the radius rule it out. Unresolved pairs are subdivided and tested again
    until none remain, so the result is exact.
    """
    max_chord_km = geo.chord_km(radius_km)
    cell_size = max_chord_km / math.sqrt(3)
    position = geo.position(F.col("latitude"), F.col("longitude"))
    points = locations.select(key, position.alias("spot")).withColumn(
        "cell", geo.grid_cell(F.col("spot"), cell_size)
    )
    cell_ids = points.groupBy("cell").agg(F.min(key).alias("home"))
    points = materialize(skew_join(points, cell_ids, "cell").drop("cell"))

    roots = connected_components(
        _find_cell_links(
            points.select("home", "spot").distinct(), cell_size, max_chord_km
        )
    )
    clustered = points.join(roots.toDF("home", "root"), "home", "left")
    return clustered.select(key, F.coalesce("root", "home").alias("group_id"))


def _find_cell_links(
    points: DataFrame, cell_size: float, max_chord_km: float
) -> DataFrame:
    pairs = _find_nearby_box_pairs(_compute_bounding_boxes(points, cell_size))
    links = []
    while True:
        classified = materialize(_judge(pairs, max_chord_km))
        links.append(classified.filter("is_linked").select(*_CELL_PAIR_COLUMNS))
        unresolved = classified.filter(~F.col("is_linked")).join(
            links[-1], _CELL_PAIR_COLUMNS, "left_anti"
        )
        if unresolved.isEmpty():
            return union_all(links)
        cells = unresolved.select(
            F.explode(F.array("first_cell", "second_cell")).alias("cell")
        )
        points = materialize(
            points.join(
                cells,
                geo.grid_cell(F.col("spot"), cell_size) == F.col("cell"),
                "left_semi",
            )
        )
        cell_size /= 2
        pairs = _expand_to_child_pairs(
            unresolved, _compute_bounding_boxes(points, cell_size)
        )


def _compute_bounding_boxes(points: DataFrame, cell_size: float) -> DataFrame:
    """Return one ``box`` per non-empty cell: its bounds, a sample of its points, and whether the sample is complete."""
    gridded = points.withColumn("cell", geo.grid_cell(F.col("spot"), cell_size))
    extents = gridded.groupBy("cell").agg(
        F.min("home").alias("home"),
        (F.count("*") <= _MAX_SAMPLE_POINTS).alias("is_whole"),
        *geo.bounding_box(F.col("spot")),
    )
    sampled_points = top_n_per_group(
        gridded, ["cell"], [F.xxhash64("spot")], _MAX_SAMPLE_POINTS
    )
    cell_samples = sampled_points.groupBy("cell").agg(
        F.collect_list("spot").alias("witnesses")
    )
    return extents.join(cell_samples, "cell").select(F.struct("*").alias("box"))


def _find_nearby_box_pairs(boxes: DataFrame) -> DataFrame:
    offsets = ", ".join(
        f"named_struct('x', {x}, 'y', {y}, 'z', {z})" for x, y, z in _NEIGHBOUR_OFFSETS
    )
    probes = boxes.toDF("first").withColumn(
        "offset", F.explode(F.expr(f"array({offsets})"))
    )
    nearby_cell = geo.vector(
        lambda axis: F.col("first.cell")[axis] + F.col("offset")[axis]
    )
    return disable_broadcast(probes).join(
        boxes.toDF("second"), nearby_cell == F.col("second.cell")
    )


def _expand_to_child_pairs(unresolved: DataFrame, children: DataFrame) -> DataFrame:
    def is_child_of(box: str) -> Column:
        return geo.vector(
            lambda axis: F.shiftright(F.col(f"{box}.cell")[axis], 1)
        ) == F.col(f"{box}_cell")

    return unresolved.join(children.toDF("first"), is_child_of("first")).join(
        children.toDF("second"), is_child_of("second")
    )


def _judge(pairs: DataFrame, max_chord_km: float) -> DataFrame:
    """Drop box pairs that cannot be linked, and flag confirmed links with ``is_linked``. The rest are unresolved."""
    first, second = F.col("first"), F.col("second")
    min_distance = geo.length(
        lambda axis: F.greatest(
            first["low"][axis] - second["high"][axis],
            second["low"][axis] - first["high"][axis],
            F.lit(0.0),
        )
    )
    is_linked = F.exists(
        first["witnesses"],
        lambda a: F.exists(
            second["witnesses"], lambda b: geo.distance(a, b) <= max_chord_km
        ),
    )
    id_cols = [
        F.col(f"{box}.{field}").alias(f"{box}_{field}")
        for box in ("first", "second")
        for field in ("home", "cell")
    ]
    return (
        pairs.filter(min_distance <= max_chord_km)
        .withColumn("is_linked", is_linked)
        .filter(~(first["is_whole"] & second["is_whole"]) | F.col("is_linked"))
        .select(*id_cols, "is_linked")
    )
