"""Incrementally update a published wide fact table without a full rebuild."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.feed import STATION_DAY_KEYS, WEATHER
from skyledger.functions.keys import dimension_key_sql, surrogate_key_sql
from skyledger.models.staging import has_readings, stage_days
from skyledger.models.star import with_surrogate_keys
from skyledger.operators.frames import isin_null_safe
from skyledger.operators.joins import anti_join, null_safe_join_condition, semi_join
from skyledger.plans.workspace import Workspace
from skyledger.scratch import materialized
from skyledger.sizing import bounded_tasks
from skyledger.sources.partitioned import Days, PartitionedTable

MEASURES = list(WEATHER.measures.values())

_PERIOD_COLUMN = "period_start"
_VIEW_COLUMNS = [
    f"{surrogate_key_sql(*STATION_DAY_KEYS)} AS observation_key",
    f"{dimension_key_sql(WEATHER.entity)} AS station_key",
    f"{dimension_key_sql(WEATHER.day)} AS date_key",
    *STATION_DAY_KEYS,
    *MEASURES,
]
_SCHEMA = (
    "station_id string, observation_date date, "
    + "".join(f"{measure} {WEATHER.value_type}, " for measure in MEASURES)
    + f"has_other_readings boolean, is_deleted boolean, {_PERIOD_COLUMN} date"
)


@dataclass(frozen=True)
class IncrementalFact:
    """The wide fact table, stored so that a change rewrites only the affected partitions.

    Rows are partitioned by ``period``: ``day``, ``week`` or ``month``. Choose the shortest period that
    still produces well-sized files. Late-arriving revisions can span so many old partitions that a merge
    amounts to a full rebuild. To avoid this, set ``amend_before``: changes to periods starting before that
    date are stored as amendments, which override the settled rows (merge-on-read) until ``settle`` compacts them.

    The extra ``has_other_readings`` column indicates whether a station day keeps its row when its last
    measure is retracted, so a merge does not need to read the raw history. The three surrogate keys are
    hashes of the station and date, several times larger than the rest of the row, so they are derived on read.
    """

    workspace: Workspace
    name: str = "fct_observations_incremental"
    period: str = "month"
    amend_before: date | None = None

    @property
    def settled(self) -> PartitionedTable:
        return self.workspace.table(
            f"warehouse/{self.name}/settled", _SCHEMA, _PERIOD_COLUMN, STATION_DAY_KEYS
        )

    @property
    def amendments(self) -> PartitionedTable:
        return self.workspace.table(
            f"warehouse/{self.name}/amendments",
            _SCHEMA,
            _PERIOD_COLUMN,
            STATION_DAY_KEYS,
        )

    def is_built(self) -> bool:
        return self.settled.is_written() and not self.settled.is_unfinished()

    def read(self) -> DataFrame:
        return with_surrogate_keys(self._current().select(*STATION_DAY_KEYS, *MEASURES))

    def publish_view(self) -> None:
        """Publish a SQL view equivalent to ``read`` under the fact table's name. The view reflects later changes."""
        columns = ", ".join(_VIEW_COLUMNS)
        query = base_query = f"SELECT {columns} FROM {self.settled.relation()} old"
        if amended := self._amended_periods():
            amendments = self.amendments.relation()
            join_condition = " AND ".join(
                f"old.{name} <=> new.{name}" for name in STATION_DAY_KEYS
            )
            periods = ", ".join(f"DATE '{period}'" for period in sorted(amended))
            query = " UNION ALL ".join(
                [
                    f"{base_query} WHERE {_PERIOD_COLUMN} IS NULL OR {_PERIOD_COLUMN} NOT IN ({periods})",
                    f"{base_query} ANTI JOIN {amendments} new ON {join_condition} WHERE {_PERIOD_COLUMN} IN ({periods})",
                    f"SELECT {columns} FROM {amendments} WHERE NOT is_deleted",
                ]
            )
        self.workspace.warehouse.publish_view(self.name, query)

    def rebuild(self, raw: DataFrame) -> None:
        """Rebuild the entire fact table from the given raw rows."""
        self.replace(stage_days(raw))

    def replace(self, station_days: DataFrame) -> None:
        """Overwrite the fact table with the given ``stage_days`` output. A failed write leaves it unchanged."""
        self.settle()
        with bounded_tasks(station_days):
            self.settled.overwrite(
                _to_stored_rows(self._with_period(station_days).filter(has_readings()))
            )
        self.publish_view()

    def merge(self, raw: DataFrame, after: date) -> DataFrame:
        """Merge all loads later than ``after`` and return the saved changes.

        The fact table must already be up to date through ``after``. Later loads, and rows with no ingestion
        date, take precedence over the published values of their readings, so earlier loads are not read and
        the merge is idempotent. As a result, a station day keeps its row if its only reading had no datatype
        and is then retracted.
        """
        new_loads = raw.filter(
            (F.col("ingestion_date") > after) | F.col("ingestion_date").isNull()
        )
        with bounded_tasks(raw), materialized(
            self._with_period(stage_days(new_loads))
        ) as updates:
            published = semi_join(
                self._current(self.settled.dates_of(updates)),
                updates.select(*STATION_DAY_KEYS),
            )
            changes = self.workspace.reports.publish(
                f"{self.name}_changes", _find_changed_days(published, updates)
            )
        self.apply(changes)
        return changes.filter(F.col("action").isNotNull()).select(
            *STATION_DAY_KEYS, "action", *MEASURES
        )

    def apply(self, station_days: DataFrame) -> None:
        """Upsert the given ``stage_days`` output, and delete station days with no remaining readings.

        ``station_days`` is evaluated several times, so it should be materialized. If interrupted, apply it again.
        """
        changes = _to_stored_rows(self._with_period(station_days))
        affected = self.settled.dates_of(changes)
        deferred = {
            period
            for period in affected
            if period and self.amend_before and period < self.amend_before
        }
        amended = self._amended_periods() & affected

        def get_pending_changes(periods: set) -> DataFrame:
            incoming = changes.filter(isin_null_safe(_PERIOD_COLUMN, periods))
            return (
                _upsert(self.amendments.read(periods & amended), incoming)
                if periods & amended
                else incoming
            )

        self._fold(affected - deferred, get_pending_changes(affected - deferred))
        if deferred or amended:
            self.amendments.overwrite_dates(
                deferred | amended, get_pending_changes(deferred)
            )
            self.publish_view()

    def settle(self) -> None:
        """Compact all amendments into the settled table, making ``read`` a plain scan. Useful before heavy reads."""
        if amended := self._amended_periods():
            self._fold(amended, self.amendments.read(amended))
            self.amendments.clear(amended)
            self.publish_view()

    def _fold(self, periods: Days, changes: DataFrame) -> None:
        with bounded_tasks(self.settled.read(periods).unionByName(changes)):
            self.settled.merge(changes, F.col("is_deleted"), periods)

    def _amended_periods(self) -> set[date | None]:
        return (
            self.amendments.dates_of(self.amendments.read())
            if self.amendments.is_written()
            else set()
        )

    def _current(self, periods: Days | None = None) -> DataFrame:
        """Return the current rows for the given periods (default: all). Only amended periods require a join."""
        base_rows = self.settled.read(periods)
        if not (amended := self._amended_periods()):
            return base_rows
        is_amended = isin_null_safe(_PERIOD_COLUMN, amended)
        merged = _upsert(base_rows.filter(is_amended), self.amendments.read(periods))
        return base_rows.filter(~is_amended).unionByName(
            merged.filter(~F.col("is_deleted"))
        )

    def _with_period(self, df: DataFrame) -> DataFrame:
        date_col = F.col("observation_date")
        return df.withColumn(
            _PERIOD_COLUMN,
            date_col if self.period == "day" else F.trunc(date_col, self.period),
        )


def _to_stored_rows(station_days: DataFrame) -> DataFrame:
    is_deleted = (~has_readings()).alias("is_deleted")
    return station_days.select(
        *STATION_DAY_KEYS, *MEASURES, "has_other_readings", is_deleted, _PERIOD_COLUMN
    )


def _upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return anti_join(existing, updates.select(*STATION_DAY_KEYS)).unionByName(updates)


def _find_changed_days(published: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the new state of each changed station day. ``action`` is null if the change is not visible to consumers."""
    measures = [
        F.when(F.array_contains("new.reported", code), F.col(f"new.{name}"))
        .otherwise(F.col(f"old.{name}"))
        .alias(name)
        for code, name in WEATHER.measures.items()
    ]
    had_other_readings = F.coalesce("old.has_other_readings", F.lit(False))
    joined = updates.alias("new").join(
        published.alias("old"),
        null_safe_join_condition("new", "old", STATION_DAY_KEYS),
        "left",
    )
    merged = joined.select(
        *[f"new.{name}" for name in STATION_DAY_KEYS],
        *measures,
        (F.col("new.has_other_readings") | had_other_readings).alias(
            "has_other_readings"
        ),
        (F.col("new.has_other_readings") & ~had_other_readings).alias("gains_others"),
        F.col("old.has_other_readings").isNotNull().alias("was_published"),
        F.struct(*[f"old.{name}" for name in MEASURES]).alias("before"),
    )
    action = (
        F.when(~F.col("was_published"), F.when(has_readings(), "insert"))
        .when(~has_readings(), "delete")
        .when(F.struct(*MEASURES) != F.col("before"), "update")
    )
    return merged.filter(action.isNotNull() | F.col("gains_others")).select(
        *STATION_DAY_KEYS, action.alias("action"), *MEASURES, "has_other_readings"
    )
