"""Tests for streaming jobs with late, out-of-order and retried micro-batches."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from skyledger.plans.workspace import Workspace
from skyledger.streaming.job import replay
from skyledger.streaming.monitors import FetchErrorWindows, QualityCounts
from skyledger.streaming.tables import (
    DocumentsToLongFact,
    RawToWideFact,
    ResponsesToRaw,
)
from tests.awkward import generate_edge_case_tables, write_tables
from tests.builders import (
    TRUNCATED_JSON,
    multiset,
    make_body,
    day,
    documents,
    midnight,
    raw,
    responses,
    collect_rows,
)


def write_and_process_rows(job, input_dir, df):
    """Append rows to the input directory, run the job on all available input and return its result."""
    df.coalesce(1).write.parquet(str(input_dir), mode="append")
    job.watch(str(input_dir)).awaitTermination()
    return job.result()


def test_stale_response_does_not_repopulate_emptied_slice(spark, workspace, tmp_path):
    job = ResponsesToRaw(workspace)
    body = make_body((1, "TMAX", 1))
    assert (
        write_and_process_rows(
            job, tmp_path, responses(spark, ("A", 1, 1, 1, 200, body))
        ).count()
        == 1
    )
    assert write_and_process_rows(
        job,
        tmp_path,
        responses(spark, ("A", 3, 1, 2, 200, "{}"), ("A", 4, 1, 1, 500, body)),
    ).isEmpty()
    assert write_and_process_rows(
        job,
        tmp_path,
        responses(spark, ("A", 2, 1, 1, 200, body), ("A", 3, 1, 3, 200, body)),
    ).isEmpty()
    assert (
        write_and_process_rows(
            job, tmp_path, responses(spark, ("A", 3, 1, 1, 200, body))
        ).count()
        == 1
    )


def test_stale_version_does_not_restore_invalidated_reading(spark, workspace, tmp_path):
    job = RawToWideFact(workspace)
    for value, ingestion_day, expected in [
        (5, 1, multiset((5,))),
        (9999, 3, multiset()),
        (6, 2, multiset()),
        (7, 4, multiset((7,))),
    ]:
        assert (
            collect_rows(
                write_and_process_rows(
                    job, tmp_path, raw(spark, (None, 1, "TMAX", value, ingestion_day))
                ),
                "temp_max_c",
            )
            == expected
        )


def test_malformed_documents_are_reported_without_stopping_stream(
    spark, workspace, tmp_path
):
    job = DocumentsToLongFact(workspace)
    assert (
        write_and_process_rows(
            job,
            tmp_path,
            documents(
                spark, ("A", 1, TRUNCATED_JSON), ("B", 1, make_body((1, "TMAX", 1)))
            ),
        ).count()
        == 1
    )
    assert collect_rows(
        job.unreadable.read(), "station_id", "is_malformed"
    ) == multiset(("A", True))


def test_published_counts_include_duplicates_across_batches(spark, workspace, tmp_path):
    job = QualityCounts(workspace)
    row = (None, 1, "TMAX", 701, None)
    for expected in [(None, 2, 2, 0, 0, 2, 1), (None, 4, 4, 0, 0, 4, 3)]:
        write_and_process_rows(job, tmp_path, raw(spark, row, row))
        assert collect_rows(workspace.reports.read(job.name)) == multiset(expected)


def test_each_batch_shuffles_only_its_own_distinct_rows(spark, workspace, tmp_path):
    rows = [("A", 1, "TMAX", value, 1) for value in range(200)] * 30
    input_df = raw(spark, *rows).withColumn("delivery", F.col("value").cast("int") % 20)
    input_df.coalesce(1).write.parquet(str(tmp_path / "inbox"), partitionBy="delivery")
    job = QualityCounts(workspace)

    query = job.watch(str(tmp_path / "inbox"), files_per_batch=1)
    query.awaitTermination()

    state_operators = [progress.stateOperators[0] for progress in query.recentProgress]
    assert [
        op.numRowsUpdated + op.customMetrics["numDroppedDuplicateRows"]
        for op in state_operators
    ] == [10] * 20
    assert collect_rows(job.result(), "row_count", "repeat_count") == multiset(
        (6000, 5800)
    )


def test_late_arriving_request_is_counted_exactly_once(spark, workspace, tmp_path):
    job = FetchErrorWindows(workspace)
    late_response = ("A", 1, 1, 1, 429, None)
    write_and_process_rows(
        job,
        tmp_path,
        responses(spark, ("A", 9, 9, 1, 200, TRUNCATED_JSON), late_response),
    )
    result_df = write_and_process_rows(
        job, tmp_path, responses(spark, late_response, ("A", 1, 1, 2, None, None))
    )
    assert collect_rows(result_df) == multiset(
        (midnight(1), 2, 2, 1, True), (midnight(9), 1, 0, 0, False)
    )


@pytest.mark.parametrize(
    ("job_type", "make_rows"),
    [
        (
            ResponsesToRaw,
            lambda spark, n: responses(
                spark, ("A", n, n, 1, 200, make_body((n, "TMAX", n)))
            ),
        ),
        (
            FetchErrorWindows,
            lambda spark, n: responses(spark, ("A", 1, 1, n, 500, None)),
        ),
        (
            DocumentsToLongFact,
            lambda spark, n: documents(spark, ("A", n, make_body((n, "TMAX", n)))),
        ),
        (RawToWideFact, lambda spark, n: raw(spark, ("A", n, "TMAX", n, 1))),
        (QualityCounts, lambda spark, n: raw(spark, ("A", n, "TMAX", n, 1))),
    ],
)
def test_retrying_stored_but_uncommitted_batch_is_idempotent(
    spark, workspace, tmp_path, job_type, make_rows
):
    class CrashingJob(job_type):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            raise InterruptedError

    write_and_process_rows(job_type(workspace), tmp_path, make_rows(spark, 1))
    with pytest.raises(StreamingQueryException):
        write_and_process_rows(CrashingJob(workspace), tmp_path, make_rows(spark, 2))

    resumed_job = job_type(workspace)
    baseline_job = job_type(Workspace.scratch(spark))
    for job in (resumed_job, baseline_job):
        job.watch(str(tmp_path)).awaitTermination()
    assert (
        collect_rows(resumed_job.result())
        == collect_rows(baseline_job.result())
        != multiset()
    )


def test_replay_delivers_rows_exactly_once_across_batches_and_restarts(
    spark, workspace
):
    batches, run_start_indices = [], []

    class RecordingJob(QualityCounts):
        def transform(self, df):
            run_start_indices.append(len(batches))
            return df

        def store(self, batch_df, batch_id):
            batches.append([row.observation_date for row in batch_df.collect()])

    rows = [("A", i, "TMAX", 1, i or None) for i in range(300)]
    replay(RecordingJob(workspace), raw(spark, *rows))

    assert (len(batches), run_start_indices) == (3, [0, 2])
    assert sorted(sum(batches, [])) == [day(i) for i in range(300)]


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return write_tables(
        spark,
        str(tmp_path_factory.mktemp("awkward")),
        generate_edge_case_tables(seed=5),
    )
