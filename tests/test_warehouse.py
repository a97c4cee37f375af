from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallywing.operators.merge import MergedTable
from tallywing.plans.tables import copy_table, read_load_metadata
from tallywing.session import overridden, run_concurrently
from tallywing.sources.scratch import new_scratch_path
from tallywing.sources.warehouse import Warehouse
from tests.helpers import assert_rows, inject_failure, create_df


def assert_stored(warehouse, name, expected):
    """Assert that a table has the expected rows when read directly, via the catalog and from a reopened warehouse."""
    assert_rows(warehouse.read(name), expected)
    assert_rows(warehouse.catalog.read(name), expected)
    assert_rows(Warehouse(warehouse.spark, warehouse.root).read(name), expected)


def test_table_can_be_overwritten_from_itself_with_new_schema(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    snapshot = warehouse.read("numbers")
    warehouse.replace(
        "numbers",
        snapshot.filter("id > 0").select(
            F.col("id").cast("string").alias("text"), F.lit(1)
        ),
    )
    assert_stored(warehouse, "numbers", [("1", 1), ("2", 1)])
    assert_rows(snapshot, [(0,), (1,), (2,)])
    assert len(warehouse.unused_folders("numbers")) == 1


@pytest.mark.parametrize("write", [Warehouse.replace, Warehouse.append])
def test_failed_write_raises_and_leaves_table_unchanged(spark, warehouse, write):
    with pytest.raises(Exception, match="Broken on purpose"):
        write(warehouse, "numbers", inject_failure(spark.range(5)))
    assert not warehouse.exists("numbers")
    warehouse.replace("numbers", spark.range(1), step=1)
    with pytest.raises(Exception, match="Broken on purpose"):
        write(warehouse, "numbers", inject_failure(spark.range(5)), step=2)
    assert_stored(warehouse, "numbers", [(0,)])
    assert warehouse.notes("numbers")["step"] == 1


def test_replace_does_not_drop_existing_managed_table(spark, warehouse):
    spark.range(2).write.saveAsTable(warehouse.catalog.full_name("theirs"))
    with pytest.raises(Exception, match="already exists"):
        warehouse.replace("theirs", spark.range(1))
    assert_rows(warehouse.catalog.read("theirs"), [(0,), (1,)])


def test_invalid_operations_raise_descriptive_errors(spark, warehouse):
    with pytest.raises(LookupError, match="no table absent"):
        warehouse.read("absent")
    with pytest.raises(ValueError, match="table name"):
        warehouse.replace("../outside", spark.range(1))
    warehouse.replace("numbers", spark.range(1))
    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        warehouse.append("numbers", spark.range(1).toDF("other"))


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, warehouse):
    df = create_df(spark, "year int, n int", [(2, 1), (22, 2), (None, 3)])
    warehouse.replace_divided("years", df, F.col("year"))
    other_files = {
        file
        for file in warehouse.read("years").inputFiles()
        if "division=2/" not in file
    }
    warehouse.replace_division(
        "years", create_df(spark, "year int, n int", [(2, 9)]), 2
    )
    assert_stored(warehouse, "years", [(2, 9), (22, 2), (None, 3)])
    warehouse.replace_division("years", df.limit(0), 2)
    assert_stored(warehouse, "years", [(22, 2), (None, 3)])
    assert len(other_files) == 2 and other_files <= set(
        warehouse.read("years").inputFiles()
    )


def test_scattered_upserts_keep_base_files_until_compaction_threshold(spark, warehouse):
    warehouse.replace(
        "pairs", spark.range(0, 10, 1, 5).withColumn("text", F.lit("old"))
    )
    base_files = warehouse.read("pairs").inputFiles()
    pairs = MergedTable(warehouse, "pairs", ["id"])
    for text, is_compacted in [
        ("first", False),
        ("second", False),
        ("third", True),
        ("fourth", True),
    ]:
        pairs.merge(spark.range(3, 12, 2).withColumn("text", F.lit(text)))
        expected = [
            (key, text if key % 2 and key > 1 else "old") for key in [*range(10), 11]
        ]
        assert_rows(pairs.read(), expected)
        assert_rows(warehouse.catalog.read("current_pairs"), expected)
        assert (
            sorted(warehouse.read("pairs").inputFiles()) != sorted(base_files)
        ) == is_compacted


def test_append_compaction_skips_base_folder(spark, warehouse, monkeypatch):
    monkeypatch.setattr("tallywing.sources.warehouse._FAN_IN", 3)
    folders = []
    for key in range(11):
        warehouse.append("numbers", spark.range(key, key + 1, 1, 1))
        folders.append(warehouse.version("numbers").folders)
    assert (
        list(map(len, folders)) == [1, 2, 3, 2, 3, 4, 3, 4, 5, 2, 3]
        and folders[-1][0] == folders[0][0]
    )
    assert_stored(warehouse, "numbers", spark.range(11))
    assert warehouse.notes("numbers")["num_rows"] == 11


def test_copy_table_is_independent_of_source_and_records_load_metadata(
    spark, warehouse
):
    warehouse.replace("source", spark.range(2))
    for _ in range(2):
        copy_table(warehouse, "source", "copy", "A copy")
    warehouse.replace("source", spark.range(0))
    assert_stored(warehouse, "source", [])
    assert_stored(warehouse, "copy", [(0,), (1,)])
    assert_rows(
        read_load_metadata(warehouse, ["copy"]),
        [
            (
                "copy",
                "spark_catalog",
                warehouse.database,
                2,
                1,
                "A copy",
                "source",
                None,
                2,
            )
        ],
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_spark, "x")


def test_scratch_path_warns_about_unqualified_local_path_on_cluster(spark):
    context = SimpleNamespace(master="yarn", _jsc=spark.sparkContext._jsc)
    with pytest.warns(UserWarning, match="file:///mnt/scratch"):
        new_scratch_path(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/mnt/scratch"}, sparkContext=context
            ),
            "x",
        )


def test_overridden_config_is_restored_on_exit(spark):
    with overridden(
        spark, {"spark.sql.shuffle.partitions": "3", "tallywing.test": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("tallywing.test", None),
    ) == ("8", None)


def test_overlapping_config_overrides_can_exit_in_fifo_order(spark):
    first, second = ExitStack(), ExitStack()
    first.enter_context(overridden(spark, {"tallywing.test": "first"}))
    second.enter_context(overridden(spark, {"tallywing.test": "second"}))
    first.close()
    assert spark.conf.get("tallywing.test") == "second"
    second.close()
    assert spark.conf.get("tallywing.test", None) is None


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
