"""Lake audits: inventory, document defects, schema drift and reconciliation with the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.feed import SLICE_KEYS
from skyledger.functions.aggregates import sum_or_zero
from skyledger.functions.documents import announced_count, json_type
from skyledger.functions.parsing import is_json_number, timestamp_day
from skyledger.models.documents import to_raw_rows, filter_well_formed, parse_documents
from skyledger.operators.frames import (
    count_differences,
    distinct_dates,
    isin_null_safe,
    union_all,
)
from skyledger.scratch import materialize

# Expected JSON type of each record field that the models read.
DECLARED_FIELDS = {"date": "string", "datatype": "string", "value": "number"}


def inventory(documents_df: DataFrame, prefix: str = "raw/") -> DataFrame:
    """Report the object count, total size, date range and largest object per station under a key prefix."""
    size_bytes = F.col("size_bytes")
    return (
        documents_df.filter(F.col("object_key").startswith(prefix))
        .withColumn("size_bytes", F.octet_length("body").cast("long"))
        .groupBy("station_id")
        .agg(
            F.count("*").alias("object_count"),
            F.count_if(size_bytes == 0).alias("zero_byte_count"),
            F.sum(size_bytes).alias("total_bytes"),
            F.min("ingestion_date").alias("first_date"),
            F.max("ingestion_date").alias("last_date"),
            F.min_by("object_key", F.struct(-size_bytes, "object_key")).alias(
                "largest_key"
            ),
            F.max(size_bytes).alias("largest_bytes"),
        )
    )


def find_document_defects(documents_df: DataFrame) -> DataFrame:
    """Return one row per document and defect type, with the number of affected records.

    ``malformed`` and ``cut_off`` (fewer records than the document declares) are document-level
    defects with a count of 1. Each document is validated independently, so no shuffle is needed.
    """
    records = F.col("records")
    defect_predicates = {
        "bad_date": lambda record: timestamp_day(record["date"]).isNull(),
        "other_date": lambda record: timestamp_day(record["date"])
        != F.col("ingestion_date"),
        "no_datatype": lambda record: record["datatype"].isNull(),
        "bad_value": lambda record: record["value"].isNull()
        | ~is_json_number(record["value"]),
    }
    defect_counts = {
        "malformed": records.isNull(),
        "cut_off": F.array_size(records) < announced_count(F.col("body")),
        **{
            name: F.array_size(F.filter(records, predicate))
            for name, predicate in defect_predicates.items()
        },
    }
    defect_structs = [
        F.struct(F.lit(name).alias("defect"), count.cast("long").alias("defect_count"))
        for name, count in defect_counts.items()
    ]
    return (
        parse_documents(documents_df)
        .select("object_key", F.inline(F.array(*defect_structs)))
        .filter(F.col("defect_count") > 0)
    )


def schema_drift(documents_df: DataFrame) -> DataFrame:
    """List each record field and JSON type in the lake, when it was first and last seen, and whether it is declared."""
    fields_df = (
        parse_documents(documents_df, "map<string, variant>")
        .select("ingestion_date", F.explode("records").alias("record"))
        .select("ingestion_date", F.explode("record").alias("field_name", "content"))
    )
    schema_matches = [
        (F.col("field_name") == name) & (F.col("json_type") == expected_type)
        for name, expected_type in DECLARED_FIELDS.items()
    ]
    return (
        fields_df.groupBy("field_name", json_type(F.col("content")).alias("json_type"))
        .agg(
            F.count("*").alias("record_count"),
            F.min("ingestion_date").alias("first_date"),
            F.max("ingestion_date").alias("last_date"),
        )
        .withColumn("is_declared", F.greatest(*schema_matches))
    )


def reconcile_loads(
    documents_df: DataFrame, stations_df: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Reconcile landed and loaded record counts per date in the lake, reporting missing documents and mismatches.

    Both sides are first aggregated to one row per slice, so large slices do not cause skew.
    """
    station_ids_df = stations_df.select(
        "station_id", F.lit(True).alias("is_listed")
    ).distinct()
    landed_df = (
        parse_documents(documents_df)
        .select(
            *SLICE_KEYS,
            F.lit(True).alias("is_landed"),
            F.array_size("records").alias("records"),
        )
        .join(station_ids_df, "station_id", "left")
    )
    slices_df = (
        union_all(
            [
                landed_df,
                _filter_to_document_dates(documents_df, raw_df).select(*SLICE_KEYS),
            ]
        )
        .groupBy(*SLICE_KEYS)
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("is_landed", "is_listed", "records")
            ],
            F.count_if(F.col("is_landed").isNull()).alias("raw_rows"),
        )
    )
    record_count = F.col("records")
    return slices_df.groupBy("ingestion_date").agg(
        F.count("is_landed").alias("object_count"),
        (F.count("is_landed") - F.count(record_count)).alias("malformed_count"),
        F.count_if(record_count == 0).alias("empty_count"),
        sum_or_zero(record_count).alias("record_count"),
        (station_ids_df.agg(F.count("*")).scalar() - F.count("is_listed")).alias(
            "missing_count"
        ),
        F.sum("raw_rows").alias("raw_row_count"),
        F.count_if(record_count != F.col("raw_rows")).alias("mismatch_count"),
    )


def diff_lake_and_warehouse(documents_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return rows whose occurrence counts differ between a well-formed document and its slice of the raw table."""
    columns = [*SLICE_KEYS, "observation_date", "datatype", "value"]
    parsed_df = materialize(
        filter_well_formed(parse_documents(documents_df)).select(*SLICE_KEYS, "records")
    )
    lake_df = to_raw_rows(parsed_df).select(*columns)
    warehouse_df = _filter_to_document_dates(parsed_df, raw_df)
    # Aggregate first so that duplicate rows are collapsed before the join.
    diff_df = count_differences(
        lake_df, warehouse_df, ("lake_count", "warehouse_count")
    )
    return diff_df.join(parsed_df, SLICE_KEYS, "left_semi")


def _filter_to_document_dates(documents_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Filter raw rows to the documents' ingestion dates, using a predicate that is pushed down to the scan."""
    return raw_df.filter(
        isin_null_safe("ingestion_date", distinct_dates(documents_df, "ingestion_date"))
    )
