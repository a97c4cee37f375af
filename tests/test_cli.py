import pyarrow.parquet as pq
import pytest

from tallywing import cli
from tallywing.plans.queries_sql import TOP_STATES_SQL
from tallywing.sources.datasets import table_path
from tallywing.sources.warehouse import Warehouse
from tests import plain_csv
from tests.helpers import assert_rows, run_duckdb


def test_list_prints_job_descriptions(capsys):
    cli.main(["list"])
    assert "Find the ten hashtags used in the most posts." in capsys.readouterr().out


def test_runs_job_by_name(spark, small_data_dir, tmp_path):
    cli.main(
        [
            "run",
            "top_states",
            "--data",
            small_data_dir,
            "--out",
            str(tmp_path / "result"),
        ]
    )
    assert_rows(
        pq.read_table(tmp_path / "result"), run_duckdb(small_data_dir, TOP_STATES_SQL)
    )


def test_refresh_requires_both_sources(capsys):
    with pytest.raises(SystemExit):
        cli.main(["refresh", "somewhere", "--manifest", "manifest.csv"])
    assert "--jdbc-url" in capsys.readouterr().err


def test_end_to_end_from_manifest_to_report(spark, small_data_dir, tmp_path):
    lines = ["archive_id,dataset,address,description"]
    for archive in plain_csv.archives(small_data_dir):
        archive_path = tmp_path / f"{archive['archive_id']}.zip"
        archive_path.write_bytes(archive["content"] or b"")
        lines.append(f"{archive['archive_id']},{archive['dataset']},{archive_path},")
    (tmp_path / "manifest.csv").write_text("\n".join(lines))
    manifest_path, warehouse_dir, report_dir, result_dir = (
        str(tmp_path / name) for name in ("manifest.csv", "tables", "report", "answer")
    )

    cli.main(
        [
            "refresh",
            warehouse_dir,
            "--manifest",
            manifest_path,
            "--data",
            small_data_dir,
        ]
    )
    cli.main(
        [
            "report",
            report_dir,
            "--warehouse",
            warehouse_dir,
            "--posts",
            table_path(small_data_dir, "posts"),
        ]
    )
    cli.main(
        [
            "sql",
            "SELECT sum(species_count) FROM top_birds_by_year",
            "--warehouse",
            warehouse_dir,
            "--out",
            result_dir,
        ]
    )

    total = (
        Warehouse(spark, report_dir)
        .read("count_birds")
        .groupBy()
        .sum("total_species")
        .first()[0]
    )
    assert total > 0
    assert_rows(pq.read_table(result_dir), [(total,)])
