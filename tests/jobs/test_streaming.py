"""Check that streaming jobs match their reference SQL regardless of arrival order or restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from time import sleep

import pytest
from pyspark.errors import StreamingQueryException

from lodgemart import streaming
from lodgemart.sinks.folder import Folder
from lodgemart.sinks.table import Table
from lodgemart.sources import read_stream
from lodgemart.streaming import runner
from lodgemart.streaming.flow import SESSION_GAP
from tests.support.compare import assert_matches_statement, assert_rows
from tests.support.messy import generate_messy_tables
from tests.support.sources import (
    at,
    booking,
    day,
    write_stream_file,
    make_source_df,
    records,
)

STREAM_SOURCE_TABLES = {
    streaming.stream_daily_sales: ["reservations"],
    streaming.stream_reservation_dedup: ["reservations"],
    streaming.stream_latest_booking_engine: ["reservations"],
    streaming.stream_pixel_coverage: ["reservations"],
    streaming.stream_channel_activation: ["daily_indicators"],
    streaming.stream_flow_activation: ["flow_events"],
    streaming.stream_flow_sessions: ["flow_events"],
    streaming.stream_chat_join: ["attendances", "attendance_conversations"],
}


@pytest.fixture
def inbox(tmp_path):
    tables = generate_messy_tables(seed=1)
    for lookup in ("organizations", "code_lists"):
        write_stream_file(tmp_path / "inbox", lookup, tables[lookup])
    return tmp_path / "inbox"


@pytest.fixture
def run(spark, inbox, tmp_path):
    return lambda job: job(spark, str(inbox), str(tmp_path / "target"))


def stop_at_first_commit(run_job, monkeypatch, committed: bool):
    """Inject a failure just before a job's first table commit, or just after if `committed`."""
    original_add_text = Folder.add_text

    def failing_add_text(folder, name, text):
        if committed:
            original_add_text(folder, name, text)
        raise InterruptedError("planted stop")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planted"
    ):
        patch.setattr(Folder, "add_text", failing_add_text)
        run_job()


@pytest.mark.parametrize("job", STREAM_SOURCE_TABLES)
def test_restarts_do_not_lose_or_duplicate_rows(
    inbox, run, messy_source, monkeypatch, job
):
    tables = generate_messy_tables(seed=1)
    for batch_index in range(3):
        for table in STREAM_SOURCE_TABLES[job]:
            write_stream_file(inbox, table, tables[table][batch_index::3])
        if batch_index < 2:
            stop_at_first_commit(
                partial(run, job), monkeypatch, committed=batch_index == 0
            )
        if batch_index == 1:
            stop_at_first_commit(partial(run, job), monkeypatch, committed=True)
    assert_matches_statement(run(job), job, messy_source)


@pytest.mark.parametrize("job", STREAM_SOURCE_TABLES)
def test_stream_bootstraps_from_full_extract(spark, sample_source, tmp_path, job):
    assert_matches_statement(
        job(spark, sample_source, str(tmp_path)), job, sample_source
    )


def test_late_counts_update_and_retract_activation(inbox, run):
    def ingest(date, conversations):
        row = {
            "company_id": "a",
            "grouped_date": day(date),
            "count_site": conversations,
        }
        write_stream_file(inbox, "daily_indicators", [row])
        return run(streaming.stream_channel_activation).drop("company_id", "channel")

    assert_rows(ingest("2025-03-10", 8), [(day("2025-03-10"), 8)])
    assert_rows(ingest("2025-03-20", 1), [(day("2025-03-10"), 8)])
    assert_rows(ingest("2025-03-10", -2), [(day("2025-03-20"), 7)])
    assert_rows(ingest("2024-01-01", -1), [])


def test_late_event_merges_sessions_across_month_boundary(inbox, run):
    def ingest(*times):
        events = [(1, "schedule", at(time)) for time in times]
        write_stream_file(
            inbox, "flow_events", records("id_organization kind created_at", *events)
        )
        return run(streaming.stream_flow_sessions).select(
            "session_start", "session_end", "events"
        )

    start = "2025-01-31 23:30"
    end = "2025-02-01 00:30"
    assert_rows(ingest(), [])
    assert_rows(ingest(start, end), [(at(start), at(start), 1), (at(end), at(end), 1)])
    assert_rows(ingest("2025-02-01 00:00"), [(at(start), at(end), 3)])


def test_late_event_updates_multi_month_session_without_rewriting_other_partitions(
    spark, inbox, run, tmp_path
):
    def ingest(*events):
        rows = [(organization, "schedule", time) for organization, time in events]
        write_stream_file(
            inbox, "flow_events", records("id_organization kind created_at", *rows)
        )
        return run(streaming.stream_flow_sessions).select("id_organization", "events")

    session_events = [
        (1, at("2025-01-20") + step * SESSION_GAP) for step in range(2400)
    ]
    ingest(*session_events, (2, at("2025-05-01")))
    table = Table(spark, tmp_path / "target" / "flow_sessions")
    may_files = table.read({"2025-05-01"}).inputFiles()
    assert_rows(ingest((1, at("2025-02-10 00:10"))), [(1, 2401), (2, 1)])
    assert may_files and table.read({"2025-05-01"}).inputFiles() == may_files


def test_polling_stream_ingests_files_and_expires_stale_output(
    spark, inbox, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "GRACE_PERIOD", timedelta(0))
    write_stream_file(inbox, "reservations", [booking("a", "2025-01-01", "1")])
    source = {"reservations": read_stream(spark, str(inbox), "reservations")}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_daily_sales, spark, source, tmp_path, poll_seconds=1
        )
        while not spark.streams.active and not future.done():
            sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_stream_file(inbox, "reservations", [booking("a", "2025-01-01", "2")])
            while not Table(spark, tmp_path / "daily_reservations").has_batch(1):
                assert not query.awaitTermination(1)
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows(future.result(), [("a", day("2025-01-01"), 2, None, 3.0)])
    assert Table(spark, tmp_path / "daily_reservations").unused_locations() == []


def test_stream_deletes_superseded_data_files(spark, inbox, run, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "GRACE_PERIOD", timedelta(0))
    for _ in range(2):
        write_stream_file(
            inbox,
            "reservations",
            [booking("a", None, "1", created_at=at("2025-01-01"))],
        )
        coverage = run(streaming.stream_pixel_coverage)
    assert {row.reservations for row in coverage.collect()} == {2}
    assert len(Folder(spark, f"{tmp_path}/target/pixel_coverage/data").names()) == 1


def test_rejects_non_streaming_dataframe(spark, tmp_path):
    source = {"reservations": make_source_df(spark, "reservations", [])}
    with pytest.raises(ValueError, match="streaming DataFrame"):
        streaming.stream_daily_sales(spark, source, tmp_path)
