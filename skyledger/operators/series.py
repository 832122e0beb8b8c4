"""Window expressions over daily time series."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DailySeries:
    """Window operations for a time series with at most one row per key and day.

    Deduplicate first, so that each window partition is bounded by the date range regardless of how
    many raw rows a key had. All expressions of one series share a single shuffle and sort.
    """

    keys: tuple[str, ...]
    day: str

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add the ``day_no`` column that the other methods order by."""
        return df.withColumn("day_no", F.unix_date(self.day))

    @property
    def timeline(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("day_no")

    def between(self, start_offset: int, end_offset: int) -> WindowSpec:
        """Return a range frame in calendar days relative to each row. It holds fewer rows if days are missing."""
        return self.timeline.rangeBetween(start_offset, end_offset)

    def day_before(self, value: Column | str) -> Column:
        """Return the value on the previous calendar day, or null if that day has no row."""
        return self._adjacent(value, 1)

    def day_after(self, value: Column | str) -> Column:
        return self._adjacent(value, -1)

    def is_in_run(self, continues_run: Column, min_days: int) -> Column:
        """Flag rows in a run of at least ``min_days``. ``continues_run`` marks rows that extend the previous day's run."""
        run_start = F.max(F.when(continues_run, None).otherwise(F.col("day_no"))).over(
            self._so_far
        )
        reaches_min_days = F.col("day_no") - run_start >= min_days - 1
        return F.max(reaches_min_days).over(self.timeline.rowsBetween(0, min_days - 1))

    def spells(
        self, df: DataFrame, min_days: int, *aggregates: Column, max_hole_days: int = 0
    ) -> DataFrame:
        """Return one row per run of at least ``min_days`` rows. A gap longer than ``max_hole_days`` starts a new run."""
        starts_new_run = (
            F.col("day_no") - F.lag("day_no").over(self.timeline) > max_hole_days + 1
        )
        run_id = F.count_if(starts_new_run).over(self._so_far)
        date_bounds = [
            F.min(self.day).alias("start_date"),
            F.max(self.day).alias("end_date"),
        ]
        return (
            self.numbered(df)
            .withColumn("run", run_id)
            .groupBy(*self.keys, "run")
            .agg(*date_bounds, F.count("*").alias("spell_days"), *aggregates)
            .filter(F.col("spell_days") >= min_days)
            .drop("run")
        )

    def gaps(self, df: DataFrame, *value_cols: str) -> DataFrame:
        """Return one row per run of missing days between two rows of a series.

        The result has ``gap_days``, the bounding ``before_date`` and ``after_date``, and each of
        ``value_cols`` on those two dates as ``before_<name>`` and ``after_<name>``.
        """
        bounds = []
        for label, name in [("date", self.day), *zip(value_cols, value_cols)]:
            bounds.append(F.lag(name).over(self.timeline).alias(f"before_{label}"))
            bounds.append(F.col(name).alias(f"after_{label}"))
        return (
            self.numbered(df)
            .select(*self.keys, *bounds)
            .withColumn(
                "gap_days", (F.datediff("after_date", "before_date") - 1).cast("long")
            )
            .filter(F.col("gap_days") > 0)
        )

    def missing_days(self, gaps: DataFrame) -> DataFrame:
        """Expand the result of ``gaps`` to one row per missing day."""
        missing_dates = F.sequence(
            F.date_add("before_date", 1), F.date_sub("after_date", 1)
        )
        return gaps.withColumn(self.day, F.explode(missing_dates))

    @property
    def _so_far(self) -> WindowSpec:
        return self.timeline.rowsBetween(Window.unboundedPreceding, 0)

    def _adjacent(self, value: Column | str, offset: int) -> Column:
        is_adjacent = (
            F.col("day_no") - F.lag("day_no", offset).over(self.timeline) == offset
        )
        return F.when(is_adjacent, F.lag(value, offset).over(self.timeline))
