from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from reelmart import schemas
from reelmart.sources.scratch import Scratch, materialize, shared_folder
from reelmart.sources.warehouse import TableExistsError, Warehouse, conform_to_schema
from tests.support import assert_same_rows, local_path, reopen_warehouse, collect_tuples


def test_write_can_overwrite_its_source_table(spark, warehouse):
    initial_df = warehouse.modeled.write("numbers", spark.range(3))
    warehouse.modeled.write("numbers", initial_df.selectExpr("id + 10 AS id"))
    assert_same_rows(
        spark.table(warehouse.modeled.qualified("numbers")), [(10,), (11,), (12,)]
    )


def test_write_can_change_schema(spark, warehouse):
    warehouse.modeled.write("numbers", spark.range(3))
    warehouse.modeled.write("numbers", spark.range(1).selectExpr("'one' AS word"))
    assert collect_tuples(warehouse.modeled.read("numbers")) == [("one",)]


def test_write_rejects_existing_table_when_replace_is_false(spark, warehouse):
    warehouse.modeled.write("numbers", spark.range(1), replace=False)
    with pytest.raises(TableExistsError):
        warehouse.modeled.write("numbers", spark.range(5), replace=False)
    assert warehouse.modeled.read("numbers").count() == 1


def test_failed_write_preserves_existing_rows_across_sessions(spark, warehouse):
    warehouse.modeled.write("numbers", spark.range(2))
    with pytest.raises(SparkRuntimeException):
        warehouse.modeled.write(
            "numbers",
            spark.range(100).selectExpr("if(id < 99, id, raise_error('lost')) AS id"),
        )
    assert_same_rows(warehouse.modeled.read("numbers"), [(0,), (1,)])

    reopened = reopen_warehouse(warehouse)
    assert_same_rows(reopened.modeled.read("numbers"), [(0,), (1,)])
    assert reopened.modeled.write("numbers", spark.range(7)).count() == 7


def test_version_without_success_marker_is_ignored(spark, warehouse):
    warehouse.modeled.write("numbers", spark.range(2))
    uncommitted_path = local_path(warehouse.modeled.location("numbers")).with_name(
        "v000000002_0badf00d"
    )
    spark.range(9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(str(uncommitted_path))
    assert reopen_warehouse(warehouse).modeled.read("numbers").count() == 2


def test_run_deletes_only_its_own_superseded_versions(spark, warehouse):
    warehouse.modeled.write("numbers", spark.range(1))
    reopened = reopen_warehouse(warehouse)
    for size in range(4):
        reopened.modeled.write("numbers", spark.range(size))
    versions = local_path(reopened.modeled.location("numbers")).parent.iterdir()
    assert sorted(int(version.name[1:10]) for version in versions) == [1, 4, 5]


def test_write_does_not_overwrite_managed_table_with_same_name(spark, warehouse):
    qualified_name = warehouse.modeled.qualified("theirs")
    spark.range(4).write.saveAsTable(qualified_name)
    with pytest.raises(TableExistsError, match="not made by this warehouse"):
        warehouse.modeled.write("theirs", spark.range(1).selectExpr("'x' AS word"))
    spark.catalog.refreshTable(qualified_name)
    assert spark.table(qualified_name).count() == 4


def test_two_warehouses_cannot_share_a_table_name(spark, warehouse, tmp_path):
    warehouse.modeled.write("numbers", spark.range(4))
    with pytest.raises(TableExistsError, match="not made by this warehouse"):
        Warehouse(spark, str(tmp_path), modeled=warehouse.modeled.name).modeled.write(
            "numbers", spark.range(1)
        )
    assert warehouse.modeled.read("numbers").count() == 4


def test_warehouse_path_supports_quotes_and_spaces(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "Ann's films"), modeled="quoted_folder")
    for size in (1, 2):
        warehouse.modeled.write("numbers", spark.range(size))
    assert reopen_warehouse(warehouse).modeled.read("numbers").count() == 2


@pytest.mark.parametrize("name", ["../escape", "a.b", "", "x; DROP TABLE y"])
def test_write_rejects_invalid_table_names(spark, warehouse, name):
    with pytest.raises(ValueError, match="not a valid name"):
        warehouse.modeled.write(name, spark.range(1))


def test_conform_to_schema_selects_reorders_and_casts_columns(spark):
    schema = schemas.schema_of({"count": "bigint", "id": "string"})
    assert collect_tuples(
        conform_to_schema(
            spark.range(1).selectExpr("id", "'3000000000' AS count", "0 AS extra"),
            schema,
        )
    ) == [(3_000_000_000, "0")]


def test_scratch_data_uses_shared_directory_and_is_cleaned_up_on_exit(spark):
    with Scratch(spark, "test") as scratch:
        saved_df = scratch.save(spark.range(3))
        scratch_file = local_path(saved_df.inputFiles()[0])
        result_df = materialize(scratch.cache(saved_df))
        assert scratch_file.is_relative_to(Path(spark.conf.get("spark.checkpoint.dir")))
    assert not scratch_file.exists()
    assert not saved_df.storageLevel.useMemory
    assert result_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))
