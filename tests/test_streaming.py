"""Tests that streaming jobs recover from a crash between writing a batch and committing it to the checkpoint."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallywing import cli
from tallywing.plans.deliveries import BIRDS
from tallywing.sources.datasets import SCHEMAS, table_path
from tallywing.sources.files import list_visible_names
from tallywing.sources.warehouse import Warehouse
from tallywing.streaming import jobs, queries, queries_sql
from tallywing.streaming.replay import stream_folder
from tallywing.streaming.sinks import BatchTable
from tests import plain_csv
from tests.helpers import assert_matches_sql, assert_rows, table

# Maps each job to its output table and the checkpoint of the stream that reads its source.
JOBS = {
    queries.stream_archive_ingest: ("loaded_archives", "loaded_archives"),
    queries.stream_all_birds: ("all_birds", "all_birds"),
    queries.stream_count_birds: ("count_birds", "count_birds_marks"),
    queries.stream_first_sightings: ("first_sightings", "first_sightings"),
    queries.stream_daily_tickets: ("tickets_per_day", "tickets_per_day"),
    queries.stream_ticket_backlog: ("ticket_backlog", "ticket_backlog"),
    queries.stream_hashtag_windows: ("hashtag_windows", "hashtag_windows_marks"),
}


class _CrashingWarehouse(Warehouse):
    """Raises immediately after table `name` has been committed `crash_after_writes` times."""

    def __init__(self, spark, root, name, crash_after_writes):
        super().__init__(spark, root)
        self._name = name
        self._writes_left = crash_after_writes

    def _switch(self, name, version):
        super()._switch(name, version)
        self._writes_left -= name == self._name
        if name == self._name and not self._writes_left:
            raise InterruptedError


def stop_and_resume(spark, job, data_dir, root):
    output_table, checkpoint = JOBS[job]
    with pytest.raises(StreamingQueryException):
        job(
            spark,
            data_dir,
            _CrashingWarehouse(
                spark, root, output_table, 2 if output_table == checkpoint else 1
            ),
        )
    warehouse = Warehouse(spark, root)
    result = job(spark, data_dir, warehouse)
    assert len(list_visible_names(f"{warehouse.checkpoint(checkpoint)}/commits")) >= 3
    return warehouse, result


@pytest.fixture(scope="module", params=["one file", "many files"])
def resumed(request, spark, awkward_data_dir, data_dir, tmp_path_factory):
    """Crash and resume every job in a thread pool, and return the futures keyed by job."""
    source_dir = tmp_path_factory.mktemp("streamed")
    for name in SCHEMAS:
        source = table_path(
            data_dir if name == "zip_archives" else awkward_data_dir, name
        )
        if request.param == "one file":
            shutil.copy(source, source_dir)
        else:
            size = -(-len(arrow_table := pq.read_table(source)) // 5)
            pq.write_to_dataset(
                arrow_table,
                table_path(source_dir, name),
                max_rows_per_file=size,
                row_group_size=size,
            )
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(
                stop_and_resume,
                spark,
                job,
                str(source_dir),
                f"{source_dir}/{job.__name__}",
            )
            for job in JOBS
        }


@pytest.mark.parametrize("job", list(JOBS)[1:])
def test_resumed_job_matches_reference_sql(resumed, awkward_data_dir, job):
    _, result = resumed[job].result()
    assert_matches_sql(
        result, awkward_data_dir, getattr(queries_sql, f"{job.__name__.upper()}_SQL")
    )


def test_resumed_archive_ingest_loads_each_archive_exactly_once(resumed, data_dir):
    warehouse, report = resumed[queries.stream_archive_ingest].result()

    files = [
        file
        for file in plain_csv.read_csv_files(data_dir)
        if file.dataset in BIRDS.datasets
    ]
    expected = []
    for archive in plain_csv.archives(data_dir):
        counts = [
            len(file.records)
            for file in files
            if file.archive_id == archive["archive_id"] and len(file.header) == 14
        ]
        if archive["dataset"] in BIRDS.datasets:
            expected.append(
                (
                    archive["archive_id"],
                    plain_csv.unzip(archive["content"])[0],
                    len(counts),
                    sum(counts),
                )
            )
    assert_rows(report, expected)
    assert_rows(
        warehouse.read("birds"),
        plain_csv.read_rows_by_position(
            data_dir, BIRDS.datasets, BIRDS.columns.values()
        ),
    )
    num_rejected = sum(row[1] != "sound" for row in expected) + sum(
        len(file.malformed) + (len(file.header) != 14) for file in files
    )
    assert warehouse.read("ingest_rejections").count() == num_rejected


def append_source_file(spark, source_dir, name, *records):
    table(spark, name, *records).coalesce(1).write.mode("append").parquet(
        table_path(source_dir, name)
    )


def test_stream_folder_reads_in_place_and_picks_up_new_files(
    spark, tmp_path, warehouse
):
    for count in (1, 2):
        append_source_file(spark, tmp_path, "tickets", {"id": count})
        tickets = stream_folder(
            spark, table_path(tmp_path, "tickets"), SCHEMAS["tickets"]
        )
        assert_rows(
            jobs.count_tickets(tickets, warehouse).catch_up().select("num_tickets"),
            [(count,)],
        )


def test_cli_ingests_new_files_incrementally(spark, tmp_path):
    for count in (1, 2):
        append_source_file(spark, tmp_path, "tickets", {"id": count})
        cli.main(
            [
                "run",
                "stream_daily_tickets",
                "--data",
                str(tmp_path),
                "--warehouse",
                str(tmp_path / "tables"),
            ]
        )
        assert (
            Warehouse(spark, str(tmp_path / "tables"))
            .read("tickets_per_day")
            .first()
            .num_tickets
            == count
        )
    assert len(list_visible_names(str(tmp_path / "tables" / "inbox-tickets"))) == 2


def test_replayed_intermediate_batch_is_not_double_counted(spark, tmp_path, warehouse):
    append_source_file(spark, tmp_path, "birds", {"how_many": "4"})
    birds = stream_folder(spark, table_path(tmp_path, "birds"), SCHEMAS["birds"])
    pipeline = jobs.count_observations(
        birds, table(spark, "sites", {}), table(spark, "species", {}), warehouse
    )
    pipeline.first.write_batch(table(spark, "birds", {"how_many": "4"}), 0)
    assert_rows(pipeline.catch_up().drop("obs_year"), [(1, 1, 4)])


def test_partial_aggregates_are_compacted_periodically(spark, warehouse, monkeypatch):
    monkeypatch.setattr("tallywing.sources.warehouse._FAN_IN", 2)
    counts = BatchTable(
        warehouse, "counts", lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    for batch_id in (0, 1, 1, 2, 3, 4):
        counts.add(spark.range(2).selectExpr("id", "1L AS n"), batch_id)
    assert (
        len(warehouse.version("counts").folders) == 2
        and warehouse.read("counts").count() == 4
    )
    assert_rows(counts.read(), [(0, 5), (1, 5)])
