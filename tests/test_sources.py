"""Tests for reading inputs and for table writes that tolerate failures and reruns."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from countinghouse.operators.joins import BROADCAST_SETTING
from countinghouse.session import run_concurrently, get_size_setting
from countinghouse.sources import catalog, scratch
from countinghouse.sources.inputs import SchemaError, read_table
from countinghouse.sources.schemas import MENU
from countinghouse.sources.store import TableStore
from countinghouse.sources.versions import SUCCESS_MARKER_OPTION
from tests.support import rows, settings, write_file, write_tables


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "odd [name] {here} 100%")


def test_read_table_reports_all_missing_or_mistyped_columns(spark, table, tmp_path):
    table("product_id string, product_name string", ("1", "a")).write.parquet(
        MENU.path(tmp_path)
    )
    with pytest.raises(
        SchemaError, match="product_id is string, not bigint; price is missing"
    ):
        read_table(spark, tmp_path, MENU)


def test_read_table_reports_missing_table(spark, tmp_path):
    with pytest.raises(SchemaError, match="menu.parquet: the table is missing"):
        read_table(spark, tmp_path, MENU)


def test_read_table_accepts_partitioned_reordered_and_extra_columns(
    spark, table, tmp_path
):
    source_df = table(
        "note int, PRICE int, product_id bigint, product_name string", (0, 9, 1, "a")
    )
    source_df.write.partitionBy("product_id").parquet(MENU.path(tmp_path))
    menu_df = read_table(spark, tmp_path, MENU)
    assert (menu_df.schema, rows(menu_df)) == (MENU.schema, [(1, "a", 9)])


def test_replace_can_read_from_target_table(store, table):
    store.replace("numbers", table("n int", (1,), (2,)))
    first_location = store.location("numbers")
    store.replace("numbers", store.read("numbers").withColumn("n", col("n") * 10))
    assert rows(store.read("numbers")) == [(10,), (20,)]
    assert (store.names(), store.superseded("numbers")) == (
        ["numbers"],
        [first_location],
    )


def test_failed_write_preserves_previous_version(store, table, spark):
    store.replace("numbers", table("n bigint", (1,)))
    failing_df = spark.range(100).select(
        when(col("id") == 99, raise_error("stop")).otherwise(0)
    )
    with pytest.raises(PySparkException):
        store.replace("numbers", failing_df)
    assert rows(store.read("numbers")) == [(1,)]


def test_uncommitted_files_are_never_read(spark, table, tmp_path):
    write_file(
        tmp_path / "menu" / "v0000000001-abc" / "part-0.parquet", MENU, [(1, "half", 1)]
    )
    store = TableStore(spark, tmp_path)
    with pytest.raises(LookupError):
        store.read("menu")
    store.replace("menu", table(MENU, (2, "whole", 2)))
    assert rows(store.read("menu")) == [(2, "whole", 2)]
    store.replace("menu", table(MENU))
    assert len(store.superseded("menu")) == 2


def test_tables_are_listed_when_success_markers_are_disabled(spark, store, table):
    with settings(spark, {SUCCESS_MARKER_OPTION: "false"}):
        store.replace("plain", table("n int", (1,)))
        store.create_and_load("typed", "n INT", table("n int", (1,)))
    assert store.names() == ["plain", "typed"]


def test_empty_table_preserves_schema(store, table):
    store.replace("menu", table(MENU))
    assert store.read("menu").schema == MENU.schema


def test_create_and_load_enforces_declared_schema(store, table, spark):
    schema_ddl = "id BIGINT, note VARCHAR(3)"
    store.create_and_load("notes", schema_ddl, table("id int, note string", (1, "abc")))
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        store.create_and_load(
            "notes", schema_ddl, table("id int, note string", (2, "abcd"))
        )
    assert rows(store.read("notes")) == [(1, "abc")]
    assert not spark.catalog.listTables(pattern="notes*")


def test_published_views_reflect_new_input_files_and_republished_results(
    spark, store, table, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in", {MENU: [(1, "a", 1), (2, "b", 2)]}, files=2
    )
    catalog.publish_inputs(spark, data_dir, [MENU], "shop")
    write_file(Path(MENU.path(data_dir)) / "later.parquet", MENU, [(3, "c", 3)])
    assert spark.table("shop.menu").count() == 3

    for result_df in (table("n int", (1,)), table("word string", ("another shape",))):
        store.replace("answer", result_df)
        catalog.publish_results(store, "shop")
        assert spark.table("shop.answer").collect() == result_df.collect()


def test_scratch_dir_uses_configured_checkpoint_dir():
    cluster_session = _make_fake_cluster_session(
        {scratch.CHECKPOINT_DIR_SETTING: "hdfs:///shared/"}
    )
    assert scratch.new_scratch_dir(cluster_session, "step").startswith(
        "hdfs:///shared/countinghouse-app/step-"
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.new_scratch_dir(_make_fake_cluster_session({}), "step")


@pytest.mark.parametrize(
    ("written", "size"), [("-1", -1), ("5b", 5), ("2k", 2048), ("1GB", 2**30)]
)
def test_get_size_setting_parses_units(spark, written, size):
    with settings(spark, {BROADCAST_SETTING: written}):
        assert get_size_setting(spark, BROADCAST_SETTING) == size


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in range(12)]) == list(
        range(12)
    )
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_scratch_dir_falls_back_to_temp_dir_only_in_local_mode():
    for master in ("local", "local[8]", "local[*,2]"):
        assert "/countinghouse-app/x-" in scratch.new_scratch_dir(
            _make_fake_cluster_session({}, master), "x"
        )
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.new_scratch_dir(
            _make_fake_cluster_session({}, "local-cluster[3,2,3000]"), "x"
        )


def _make_fake_cluster_session(
    conf: dict[str, str], master: str = "yarn"
) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)
