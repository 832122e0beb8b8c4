"""Configuration for feeds of daily readings, including the weather feed."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Feed:
    """Column names and cleaning rules for a table with one row per version of a reading.

    Attributes:
        entity: Column that identifies the measured entity.
        day: Name of the reading date column in staging and the star schema.
        attribute: Column that identifies the measured quantity.
        value: Column that holds the measurement. Null, NaN and infinity are treated as missing.
        version: Column that orders the versions of a reading. Null is treated as the latest.
        day_source: Source date or timestamp column for the reading date, if different from ``day``.
        value_type: SQL type that values are cast to.
        version_type: SQL type that versions are cast to.
        staged_value: Name of the value column in staging.
        entity_name: Base name for the entity's dimension table and key column.
        measures: Mapping of accepted attributes to their columns in the wide fact table. A feed
            without measures accepts any attribute and produces a long fact table.
        limited: Attributes whose readings are dropped when their absolute value exceeds ``limit``.
        limit: Maximum absolute value for the attributes in ``limited``.
        complete_rows_only: Whether to ignore rows with a null entity, day, attribute, value or version.
    """

    entity: str
    day: str
    attribute: str
    value: str
    version: str
    day_source: str | None = None
    value_type: str = "decimal(38,9)"
    version_type: str = "date"
    staged_value: str = "value"
    entity_name: str = "entity"
    measures: Mapping[str, str] = field(default_factory=dict)
    limited: tuple[str, ...] = ()
    limit: float = 0
    complete_rows_only: bool = False

    def __post_init__(self) -> None:
        if self.measures and not set(self.limited) <= set(self.measures):
            raise ValueError("A feed with measures can limit only those measures.")

    @property
    def grain(self) -> list[str]:
        """The columns that identify a reading."""
        return [self.entity, self.day, self.attribute]

    @property
    def required(self) -> list[str]:
        """The source columns that must never be null."""
        return [self.entity, self.day_source or self.day, self.version]

    @property
    def entity_key(self) -> str:
        return f"{self.entity_name}_key"

    @property
    def entity_dimension(self) -> str:
        return f"dim_{self.entity_name}"


TEMPERATURES = ("TMAX", "TMIN")
AMOUNTS = ("PRCP", "SNOW")

WEATHER = Feed(
    entity="station_id",
    day="observation_date",
    attribute="datatype",
    value="value",
    version="ingestion_date",
    staged_value="reading_value",
    entity_name="station",
    # Maps the service's codes for the four modelled measures to their columns in the wide fact table.
    measures={
        "TMAX": "temp_max_c",
        "TMIN": "temp_min_c",
        "PRCP": "precipitation_mm",
        "SNOW": "snowfall_mm",
    },
    limited=TEMPERATURES,
    limit=700,
)

# The service revises recent data, so each run also refetches this many days before its run date.
LOOKBACK_DAYS = 3

# Key columns for a reading, a station day, a slice (the rows loaded from one document),
# a fetch (one run requesting one document) and a request (a single attempt of a fetch).
READING_KEYS = WEATHER.grain
STATION_DAY_KEYS = ["station_id", "observation_date"]
SLICE_KEYS = ["station_id", "ingestion_date"]
FETCH_KEYS = ["station_id", "run_date", "target_date"]
REQUEST_KEYS = [*FETCH_KEYS, "attempt"]
