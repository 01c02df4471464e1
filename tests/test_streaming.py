import time
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from highseason import Output
from highseason.catalog import JOBS
from highseason.session import configured
from highseason.sources.storage import Folder
from highseason.streaming import downloads, releases
from highseason.streaming.runner import TriggerConfig
from tests import awkward
from tests.support import (
    add_rows,
    assert_same_rows,
    list_data_files,
    query_expected_rows,
    collect_rows,
    write_tables,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
NOON = datetime(2026, 8, 1, 12, tzinfo=UTC)


def run_with_a_stop(spark, job: str, folder: Path) -> tuple[list[dict], list[dict]]:
    """Stream shuffled input in three parts, restarting after the second. Return the actual and expected rows."""
    tables = awkward.tables(seed=3)
    output = folder / "output"
    input_table = "export_files" if job.endswith("_files") else "hotel_releases"
    rows = Random(0).sample(tables[input_table], len(tables[input_table]))
    source = write_tables(folder / "input", **tables | {input_table: rows[0::3]})
    add_rows(source, input_table, rows[1::3])
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        JOBS[job](spark, source, str(output), TriggerConfig(files_per_batch=1))

    add_rows(source, input_table, rows[2::3])
    return collect_rows(JOBS[job](spark, source, str(output))), query_expected_rows(
        source, job
    )


@pytest.fixture(scope="module")
def restarted(spark, tmp_path_factory) -> dict[str, Future]:
    """Fail each stream after it publishes its second batch but before Spark commits it, so the restart replays it."""
    original_create_text = Folder.create_text

    def publish_and_fail_second_batch(folder, name, text):
        original_create_text(folder, name, text)
        if name.endswith("2.json"):
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMING_JOBS)
    ) as pool:
        patch.setattr(Folder, "create_text", publish_and_fail_second_batch)
        return {
            job: pool.submit(run_with_a_stop, spark, job, tmp_path_factory.mktemp(job))
            for job in STREAMING_JOBS
        }


def test_revision_retracts_alert_and_late_release_does_not_restore_it(
    spark, tmp_path, output
):
    source = write_tables(
        tmp_path / "input",
        regions=awkward.REGIONS,
        stored_hotel=[(202507, 2, 1, 1, 100)],
    )

    def ingest_release(release_id: int, nights: int) -> list[int]:
        published_at = NOON + timedelta(days=release_id)
        add_rows(
            source,
            "hotel_releases",
            [(release_id, 202607, 2, 1, 1, nights, published_at, published_at)],
        )
        return [
            alert.nights
            for alert in releases.stream_decline_alerts(spark, source, output).collect()
        ]

    assert [ingest_release(1, 90), ingest_release(3, 100), ingest_release(2, 80)] == [
        [90],
        [],
        [],
    ]


def test_rejected_download_retracts_rows_from_previous_download(
    spark, tmp_path, output
):
    # Both files contain synthetic data.
    header = "Comunidades y Ciudades Autónomas;Provincias;Viajeros y pernoctaciones;Residencia: Nivel 2;Periodo;Total"
    contents = [
        f"{header}\nAlta;;Viajero;;2026M07;12\n".encode(),
        b"<html>Error</html>",
    ]
    source = write_tables(tmp_path / "input", region_labels=awkward.LABELS)
    fact_snapshots = []
    for file_id, content in enumerate(contents):
        add_rows(
            source,
            "export_files",
            [(file_id, "hotels.csv", "Norte", "hotels", NOON, content)],
        )
        fact_snapshots.append(
            downloads.stream_hotel_files(spark, source, output).collect()
        )
    assert fact_snapshots == [[(202607, 5, 1, 12, None)], []]
    (reject,) = Output(spark, output).current().read("live_hotel_rejects").collect()
    assert (reject.file_id, reject.reason) == (1, "missing_columns")


def test_running_stream_ingests_newly_arrived_files(spark, tmp_path, output):
    source = write_tables(
        tmp_path / "input", hotel_releases=[(1, 202607, 2, 1, 1, 30, NOON, NOON)]
    )
    submarket_releases = [
        (market_key, 202607, 2, market_key, 1, 15, NOON, NOON) for market_key in (2, 3)
    ]
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            releases.stream_market_reconciliation,
            spark,
            source,
            output,
            TriggerConfig(every="1 second"),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            assert (
                Output(spark, output)
                .current()
                .read("market_reconciliation")
                .first()
                .status
                == "incomplete"
            )
            add_rows(source, "hotel_releases", submarket_releases)
            query.processAllAvailable()
        finally:
            query.stop()
    assert [row.status for row in future.result().collect()] == ["ok"]


def test_empty_source_directory_produces_empty_table(spark, tmp_path, output):
    (tmp_path / "hotel_releases.parquet").mkdir()
    assert releases.stream_current_figures(spark, str(tmp_path), output).collect() == []


def test_supports_rocksdb_state_store(spark, awkward_data):
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    with configured(spark, {"spark.sql.streaming.stateStore.providerClass": provider}):
        totals = collect_rows(releases.stream_year_to_date(spark, awkward_data))
    assert_same_rows(totals, query_expected_rows(awkward_data, "stream_year_to_date"))


def test_publication_dates_use_utc_regardless_of_session_time_zone(spark, awkward_data):
    with configured(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        activity = collect_rows(releases.stream_release_activity(spark, awkward_data))
    assert_same_rows(
        activity, query_expected_rows(awkward_data, "stream_release_activity")
    )


def test_release_redelivered_days_later_is_deduplicated(spark, tmp_path, output):
    source = write_tables(tmp_path / "input", regions=awkward.REGIONS)
    for delay in (timedelta(days=3), timedelta(hours=1)):
        add_rows(
            source, "hotel_releases", [(1, 202607, 2, 1, 1, 30, NOON, NOON + delay)]
        )
    (activity,) = releases.stream_release_activity(
        spark, source, output, TriggerConfig(files_per_batch=1)
    ).collect()
    assert (activity.releases, activity.late_releases, activity.max_delay_seconds) == (
        1,
        0,
        3600,
    )


def rows_written_by_two_batches(spark, job: str, folder: Path) -> list[int]:
    """Count the rows written by loading one month for 300 territories, then by updating it for one territory."""
    # The files contain synthetic data.
    header = "Comunidades y Ciudades Autónomas;Provincias;Viajeros y pernoctaciones;Residencia: Nivel 2;Periodo;Total"
    content = f"{header}\nAlta;;Viajero;;2026M07;12\n".encode()
    keys = range(300)
    counts = []
    regions = [(key, f"T{key}", "Alta", False, key, None) for key in keys]
    source = write_tables(
        folder / "input",
        regions=regions,
        region_labels=[(f"T{key}", "Alta", key) for key in keys],
    )
    for first_id, batch in ((0, keys), (1000, [7])):
        add_rows(
            source,
            "export_files",
            [
                (first_id + n, f"{n}.csv", f"T{n}", "hotels", NOON, content)
                for n in batch
            ],
        )
        add_rows(
            source,
            "hotel_releases",
            [(first_id + n, 202607, n, 1, 1, 30, NOON, NOON) for n in batch],
        )
        existing_files = list_data_files(folder / "output")
        assert JOBS[job](spark, source, str(folder / "output")).count() == len(keys)
        counts.append(
            sum(
                pq.read_metadata(path).num_rows
                for path in list_data_files(folder / "output") - existing_files
            )
        )
    return counts


def test_small_batch_rewrites_small_fraction_of_rows(spark, tmp_path):
    jobs = [
        "stream_hotel_files",
        "stream_current_figures",
        "stream_release_activity",
        "stream_market_reconciliation",
    ]
    with ThreadPoolExecutor(len(jobs)) as pool:
        for initial_count, update_count in pool.map(
            lambda job: rows_written_by_two_batches(spark, job, tmp_path / job), jobs
        ):
            assert 0 < update_count < initial_count / 30
