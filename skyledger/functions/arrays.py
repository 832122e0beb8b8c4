"""Column expressions for small arrays, evaluated within a single row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prevents floating-point error from dropping a value that lies exactly on the clipping threshold.
_ROUNDING_TOLERANCE = 1e-11


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in conditions.items()])
    )


def median(values: Column) -> Column:
    """Return the exact median of an array without nulls, or null if the array is empty."""

    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return (
            F.get(sorted_values, F.shiftright(size - 1, 1))
            + F.get(sorted_values, F.shiftright(size, 1))
        ) / 2

    return evaluate_once(F.sort_array(values), median_of_sorted)


def sigma_clip(values: Column, num_stddevs: float) -> Column:
    """Iteratively remove values more than ``num_stddevs`` standard deviations from the mean.

    Returns a struct with the remaining values (``kept``), their ``mean`` and sample ``stddev``, and
    the number of ``passes`` that removed outliers. Each such pass removes at least one value, so
    one iteration per input value guarantees convergence.
    """

    def make_state(
        kept: Column, mean: Column, stddev: Column, passes: Column, done: Column
    ) -> Column:
        fields = {
            "kept": kept,
            "mean": mean,
            "stddev": stddev,
            "passes": passes,
            "done": done,
        }
        return F.struct(*[column.alias(name) for name, column in fields.items()])

    def remove_outliers(state: Column, stats: Column) -> Column:
        threshold = num_stddevs * stats["stddev"] + _ROUNDING_TOLERANCE

        def next_state(kept: Column) -> Column:
            done = F.size(kept) == F.size(state["kept"])
            passes = state["passes"] + (~done).cast("int")
            return make_state(kept, stats["mean"], stats["stddev"], passes, done)

        return evaluate_once(
            F.filter(state["kept"], lambda x: F.abs(x - stats["mean"]) <= threshold),
            next_state,
        )

    def step(state: Column, _: Column) -> Column:
        clipped = evaluate_once(
            _mean_and_stddev(state["kept"]), lambda stats: remove_outliers(state, stats)
        )
        return F.when(state["done"], state).otherwise(clipped)

    return F.aggregate(
        values, make_state(values, F.lit(0.0), F.lit(0.0), F.lit(0), F.lit(False)), step
    )


def _mean_and_stddev(values: Column) -> Column:
    def compute_stats(mean: Column) -> Column:
        sum_of_squares = F.aggregate(
            values, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
        )
        stddev = F.sqrt(sum_of_squares / F.greatest(F.size(values) - 1, F.lit(1)))
        return F.struct(mean.alias("mean"), stddev.alias("stddev"))

    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return evaluate_once(F.try_divide(total, F.size(values)), compute_stats)
