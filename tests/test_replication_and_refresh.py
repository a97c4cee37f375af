import uuid
from collections import Counter
from dataclasses import replace

import pytest

from tallywing.functions.csv_fields import Dialect
from tallywing.plans import models, queries
from tallywing.plans.deliveries import BIRDS, SPECIES, Delivery
from tallywing.plans.queries_sql import (
    ALL_BIRDS_SQL,
    DAILY_TICKETS_SQL,
    TOP_BIRDS_BY_YEAR_SQL,
)
from tallywing.plans.refresh import refresh
from tallywing.sources.datasets import OBSERVATION_COLUMNS
from tallywing.sources.warehouse import Warehouse
from tests import plain_csv
from tests.helpers import assert_rows, create_df, run_duckdb, table, build_zip


@pytest.fixture
def database_url(spark):
    """Return the JDBC URL of an empty in-memory Derby database in the Spark JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


class _SimulatedCrash(BaseException):
    pass


class _FaultInjectingWarehouse(Warehouse):
    """Counts write attempts per table and raises the exceptions listed for it in `faults`, one per attempt."""

    def __init__(self, base_warehouse, database, **faults):
        super().__init__(base_warehouse.spark, base_warehouse.root, database)
        self.troubles, self.writes = faults, Counter()

    def replace(self, name, df, **notes):
        self.writes[name] += 1
        if self.troubles.get(name):
            raise self.troubles[name].pop()
        super().replace(name, df, **notes)


SITES_HEADER = "a,b,c,d,e,f,g,h,i,j\n"
BIRDS_HEADER = ",".join(OBSERVATION_COLUMNS) + "\n"
FILES = {
    "species": "a,b,c,d\nq,Quail,Callipepla,1\n",
    "sites": SITES_HEADER + "L1,P1,1,1,0.01,yes,1,2020-01-01,01,\n",
    "checklist_2023": BIRDS_HEADER
    + "c,o,L1,P1,1.5,2.5,US-CA,2021,1,2,q,3,2,0\nshort\n",
}


@pytest.fixture(scope="module")
def small_sources(spark):
    return build_sources(spark, FILES)


def build_sources(spark, files):
    archives = [
        {
            "archive_id": archive_id,
            "dataset": name,
            "content": build_zip(("a.csv", text)),
        }
        for archive_id, (name, text) in enumerate(files.items())
    ]
    database = {
        "public.tickets": table(spark, "tickets", {"id": 1}),
        "public.events": table(spark, "app_events", {"id": 1}),
    }
    return (
        table(spark, "zip_archives", *archives, {"archive_id": 9, "content": None}),
        database.get,
    )


@pytest.mark.parametrize("stop_at", ["archive_entries", "birds", "public_tickets"])
def test_restart_builds_only_unfinished_tables(warehouse, small_sources, stop_at):
    crashed = _FaultInjectingWarehouse(
        warehouse, warehouse.database, **{stop_at: [_SimulatedCrash()]}
    )
    with pytest.raises(_SimulatedCrash):
        refresh(*small_sources, crashed)
    assert not warehouse.exists(stop_at)

    # Use a different database to simulate the empty catalog of a new session.
    restarted = _FaultInjectingWarehouse(warehouse, f"{warehouse.database}_again")
    table_stats = refresh(*small_sources, restarted).collect()

    assert {row.num_rows for row in table_stats} == {1} and len(table_stats) == 10
    assert_rows(
        restarted.catalog.read("top_birds_by_year"), [(2021, "Quail", "US", "CA", 3)]
    )
    assert {
        name
        for name in restarted.writes
        if name in crashed.writes and not name.startswith(stop_at)
    } == set()


def test_refresh_without_resume_reruns_completed_steps(warehouse, small_sources):
    with pytest.raises(_SimulatedCrash):
        refresh(
            *small_sources,
            _FaultInjectingWarehouse(
                warehouse, warehouse.database, tickets=[_SimulatedCrash()]
            ),
        )
    restarted = _FaultInjectingWarehouse(warehouse, warehouse.database)
    assert {
        row.num_rows
        for row in refresh(*small_sources, restarted, resume=False).collect()
    } == {1}
    assert restarted.writes["archive_entries"] == restarted.writes["birds"] == 1


def test_selective_refresh_rebuilds_only_selected_and_downstream_tables(
    warehouse, small_sources
):
    for selected in (["birds", "nonsense"], ["birds", "tickets"]):
        with pytest.raises(LookupError, match=selected[1]):
            refresh(*small_sources, warehouse, chosen=selected)
    assert not warehouse.exists("archive_entries")

    refresh(*small_sources, warehouse)
    reopened = _FaultInjectingWarehouse(warehouse, f"{warehouse.database}_again")
    stats = refresh(
        *small_sources, reopened, chosen=["public_events", "top_birds_by_year"]
    )
    assert_rows(
        stats.select("table_name", "num_rows"),
        [("public_events", 1), ("events", 1), ("top_birds_by_year", 1)],
    )
    assert reopened.writes == {"public_events": 1, "events": 1}


def test_failed_step_is_retried_three_times_and_next_refresh_rebuilds_all_tables(
    warehouse, small_sources
):
    flaky = _FaultInjectingWarehouse(
        warehouse, warehouse.database, tickets=[OSError()] * 3
    )
    initial_stats = refresh(*small_sources, flaky).collect()
    assert flaky.writes["tickets"] == 4
    assert_rows(warehouse.read("birds_malformed").select("raw_text"), [("short",)])

    failing = _FaultInjectingWarehouse(
        warehouse, warehouse.database, tickets=[OSError("Still down")] * 4
    )
    with pytest.raises(OSError, match="Still down"):
        refresh(*small_sources, failing)
    assert failing.writes == flaky.writes
    assert_rows(refresh(*small_sources, warehouse), initial_stats)


@pytest.mark.parametrize(
    ("site", "strays"),
    [
        ("7", ["007,2020,5", "NA,2020,5", "7,NA,5", "7,2020,NA", "7,2020,05"]),
        ("1.10", ["1.1,2020,5"]),
        ("7", []),
    ],
)
def test_all_birds_model_handles_type_drift(spark, warehouse, site, strays):
    join_keys = (key.split(",") for key in [f"{site},2020,5", *strays])
    birds_csv = "".join(
        f"1,2,{loc},{season},NA,2,US-CA,2021,1,2,{code},3,1,NA\n"
        for loc, season, code in join_keys
    )
    files = {
        "species": "a,b,c,d\n5,Quail,Callipepla,1\n",
        "sites": f"{SITES_HEADER}{site},2020,1,1,0.01,yes,1,2020-01-01,01,\n",
        "checklist_2023": BIRDS_HEADER + birds_csv,
    }
    refresh(*build_sources(spark, files), warehouse)
    model = warehouse.catalog.read("all_birds")
    assert (
        model.dtypes
        == models.all_birds(
            *(table(spark, name) for name in ("birds", "sites", "species"))
        ).dtypes
    )
    actual = model.select(
        "checklist_id",
        "loc_id",
        "latitude",
        "longitude",
        "species_code",
        "nearby_feeders",
    )
    assert_rows(actual, [("1", site, None, 2.0, "5", "1")])


def test_failed_download_keeps_existing_tables_and_is_retried_on_restart(
    spark, warehouse, small_sources, tmp_path
):
    def publish_and_refresh(version, *datasets):
        for name in datasets:
            (tmp_path / f"{version}-{name}.zip").write_bytes(
                build_zip(("a.csv", FILES[name].replace("Quail", version)))
            )
        manifest_rows = [
            (key, name, str(tmp_path / f"{version}-{name}.zip"))
            for key, name in enumerate(FILES)
        ]
        manifest = create_df(
            spark, "archive_id bigint, dataset string, address string", manifest_rows
        )
        refresh(manifest, small_sources[1], warehouse)

    publish_and_refresh("Old", *FILES)
    with pytest.raises(ConnectionError, match="Archive 1 is missing"):
        publish_and_refresh("New", "species", "checklist_2023")
    assert_rows(warehouse.catalog.read("all_birds").select("bird_name"), [("Old",)])
    publish_and_refresh("New", "sites")
    assert_rows(warehouse.catalog.read("all_birds").select("bird_name"), [("New",)])


def test_refresh_supports_header_mapping_and_custom_csv_dialects(spark, warehouse):
    files = FILES | {
        "sites": "New;PROJ_PERIOD_ID;count_area_size_sq_m_atleast;population_atleast;nearby_feeders;LOC_ID\n"
        '"a;b";P1;1.01;4;0,5;L1\n',
        "species": "q\tQuail, Valley\tCallipepla\t1\n",
    }
    by_header = Delivery("sites", ("sites",), dialect=Dialect(";"))
    deliveries = [
        BIRDS,
        by_header,
        replace(SPECIES, dialect=Dialect("\t", header=False)),
    ]
    refresh(
        *build_sources(spark, files),
        warehouse,
        deliveries=deliveries,
        copies={"public.tickets": "tickets"},
    )
    actual = warehouse.catalog.read("all_birds").select(
        "bird_name", "nearby_feeders", "population_city"
    )
    assert_rows(actual, [("Quail, Valley", "0,5", "d. >100,000")])
    assert warehouse.read("sites").first().New == "a;b" and not warehouse.exists(
        "events"
    )


def test_refresh_by_header_matches_reference_sql_on_sample_archives(
    spark, data_dir, tmp_path
):
    loaded_dir = plain_csv.write_tables_from_archives(data_dir, tmp_path, by_name=True)
    expected = run_duckdb(loaded_dir, ALL_BIRDS_SQL).drop_columns("is_valid")
    model = queries.refresh_by_header(spark, data_dir)
    assert dict(model.dtypes)["is_valid"] == "string" and len(expected) > 1000
    assert_rows(model.drop("is_valid"), expected)


def test_single_table_refresh_publishes_no_models(warehouse, small_sources):
    assert_rows(
        refresh(*small_sources, warehouse, deliveries=[SPECIES], copies={}),
        [("species", "table", 1, 4)],
    )
