"""Tests for partitioned table writes and staging, including task failures."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count, lit, raise_error, when, xxhash64

from chatyard.staging import Staging, materialize, get_shared_folder, temporary_results
from chatyard.warehouse.compaction import (
    compact,
    compact_fragmented_partitions,
    file_statistics,
)
from chatyard.warehouse.database import Warehouse
from chatyard.warehouse.tables import WriteResult
from tests.files import get_files_by_date, keeping_files
from tests.rows import frame, january, values

ONE, TWO, THREE = map(january, (1, 2, 3))


@pytest.fixture
def rows(spark):
    return lambda *pairs: frame(spark, "key string, day date", pairs)


@pytest.fixture
def table(warehouse, rows):
    table = warehouse.dated_table("things", "day")
    table.append(rows(("a", ONE), ("b", TWO), ("n", None)))
    return table


def test_replace_dates_drops_emptied_partitions_and_preserves_others(table, rows):
    with keeping_files(table, TWO):
        result = table.replace_dates([ONE, None, THREE], rows(("a2", ONE)))
    assert result == WriteResult(1, frozenset({ONE, None}))
    assert values(table.read()) == [("a2", ONE), ("b", TWO)]


def test_append_does_not_restore_rows_from_dropped_partitions(table, rows):
    table.drop_dates([ONE, None])
    table.append(rows(("a2", ONE), ("n2", None)))
    assert values(table.read(), "key") == ["a2", "b", "n2"]


def test_rewrite_preserves_sentinel_dates(warehouse, rows):
    table = warehouse.dated_table("things", "day")
    dates = [date.min, date(1582, 10, 10), date.max]
    table.append(rows(*(("a", day) for day in dates)))
    assert table.rewrite(table.dates(), lambda df: df).dates == set(dates)
    assert values(table.read(), "day") == dates


def test_append_matches_columns_by_name_and_evolves_schema(spark, table):
    with keeping_files(table, ONE, TWO, None):
        table.append(frame(spark, "day date, tags array<string>", [(ONE, [])]))
    assert table.read().columns == ["key", "tags", "day"]
    assert values(table.read_dates([ONE]), "key", "tags") == [("a", None), (None, [])]


def test_append_adds_nested_fields_and_still_accepts_old_schema(spark, warehouse):
    table = warehouse.dated_table("nested", "day")
    old_df = frame(
        spark, "items array<struct<a int>>, day date", [([{"a": 1}, None], ONE)]
    )
    table.append(old_df)
    with keeping_files(table, ONE):
        table.append(
            frame(
                spark, "items array<struct<b int, a int>>, day date", [([(3, 2)], ONE)]
            )
        )
        table.append(old_df)
    assert values(table.read(), "items") == [
        *[[{"a": 1, "b": None}, None]] * 2,
        [{"a": 2, "b": 3}],
    ]
    assert table.overwrite(old_df) == WriteResult(1, frozenset({ONE}))


def test_merge_moves_row_without_rewriting_insert_only_partitions(table, rows):
    with keeping_files(table, TWO, None):
        table.merge(rows(("a", ONE)), rows(("a", TWO), ("c", THREE)), key=["key"])
    assert values(table.read()) == [("a", TWO), ("b", TWO), ("c", THREE), ("n", None)]
    assert ONE not in table.dates()


def test_append_unseen_is_idempotent_with_null_keys(table, rows):
    batch_df = rows(("a", ONE), ("c", ONE), ("n", None), (None, None))
    assert [table.append_unseen(batch_df, ["key"]).rows for _ in range(2)] == [2, 0]
    assert table.append_unseen(rows((None, None)), ["key"]) == WriteResult()


def test_failed_write_raises_and_leaves_table_unchanged(warehouse, table):
    before = values(table.read())
    unpartitioned_table = warehouse.table("whole")
    unpartitioned_table.rebuild(table.read())
    failing_df = table.read().withColumn("key", raise_error("key").cast("string"))
    for write in (table.overwrite, table.append, unpartitioned_table.rebuild):
        with pytest.raises(PySparkException):
            write(failing_df)
    assert values(table.read()) == values(unpartitioned_table.read()) == before


def test_rebuild_recovers_from_interruption_after_drop(spark, warehouse):
    table = warehouse.table("whole")
    table.rebuild(spark.range(1))
    original_drop = table.drop

    def drop_and_raise():
        original_drop()
        raise InterruptedError

    table.drop = drop_and_raise
    with pytest.raises(InterruptedError):
        table.rebuild(spark.range(2))
    assert values(warehouse.table("whole").read()) == [0, 1]


def test_task_retry_does_not_duplicate_or_miscount_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    input_df = spark.range(0, 100, numPartitions=2).select(
        col("id").cast("string"), lit(ONE)
    )
    flaky_df = input_df.toDF("key", "day").mapInArrow(
        fail_first_attempt, "key string, day date"
    )
    with Staging(spark) as staging:
        staged_df, metrics = staging.keep_and_measure(flaky_df, rows=count("*"))
        assert staged_df.count() == metrics["rows"] == 100
    assert table.replace_dates([ONE], flaky_df, as_partitioned=True).rows == 100
    assert table.read_dates([ONE]).count() == 100


def test_replace_dates_requires_dynamic_partition_overwrite(warehouse, rows):
    static_table = warehouse.dated_table("foreign", "day")
    rows(("a", ONE), ("b", TWO)).write.partitionBy("day").saveAsTable(static_table.name)
    with pytest.raises(ValueError, match="dynamic"):
        static_table.replace_dates([ONE], rows(("a2", ONE)))
    assert values(static_table.read(), "key") == ["a", "b"]


def test_skewed_partition_is_written_by_multiple_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    table = Warehouse.scratch(session).dated_table("things", "day")
    day = when(col("id") % 1_000 == 0, TWO).otherwise(ONE).alias("day")
    table.append(session.range(0, 100_000, numPartitions=8).select("id", day))
    files = get_files_by_date(table)
    assert len(files[ONE]) > 2 and len(files[TWO]) == 1


def test_compaction_merges_small_files_and_skips_compact_partitions(table, rows):
    table.append(rows(("a", ONE), ("n2", None)))
    before = values(table.read())
    with keeping_files(table, TWO):
        assert compact(table) == {ONE, None}
    assert values(table.read()) == before
    assert values(file_statistics(table), "files") == [1, 1, 1]
    assert compact(table) == set()


def test_compaction_splits_large_partition_by_target_file_size(spark, warehouse):
    table = warehouse.dated_table("things", "day")
    keys_df = spark.range(0, 12_000, numPartitions=12).select(
        xxhash64("id").alias("key")
    )
    table.replace_dates([], keys_df.withColumn("day", lit(ONE)), as_partitioned=True)
    (partition_bytes,) = values(file_statistics(table), "bytes")
    compact(table, target_bytes=partition_bytes // 3 + 1)
    assert 1 < len(get_files_by_date(table)[ONE]) <= 3
    assert values(table.read(), "key") == values(keys_df)


def test_compaction_aborts_before_replacing_files_on_row_count_mismatch(table, rows):
    table.append(rows(("a", ONE)))
    with keeping_files(table, ONE), pytest.raises(RuntimeError, match="2 rows, not 3"):
        compact(table, file_statistics(table).withColumn("rows", col("rows") + 1))


def test_temporary_results_cleans_up_directories_and_databases(spark, warehouse):
    def list_paths_and_databases():
        return set(Path(get_shared_folder(spark)).iterdir()), values(
            spark.sql("SHOW DATABASES")
        )

    before = list_paths_and_databases()
    with temporary_results():
        Warehouse.scratch(spark).table("made").rebuild(
            materialize(spark.range(3), "result")
        )
        warehouse.table("kept").rebuild(spark.range(1))
    assert list_paths_and_databases() == before
    assert values(warehouse.table("kept").read()) == [0]


def test_only_fragmented_partitions_are_compacted_after_load(table, rows):
    table.append(rows(("a", ONE), ("b", TWO), ("n", None)))
    table.append(rows(("b", TWO), ("n", None)))
    assert compact_fragmented_partitions(table, [ONE, None], min_files=6) == set()
    assert compact_fragmented_partitions(table, [ONE, None], min_files=3) == {None}


def test_staging_uses_checkpoint_dir_and_removes_only_its_own_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "other").touch()
    with Staging(session) as staging:
        staging.keep(session.range(3))
        assert any(tmp_path.rglob("*.parquet"))
    assert list(tmp_path.iterdir()) == [tmp_path / "other"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_warehouse_rejects_sql_injection_in_database_name(spark):
    with pytest.raises(ValueError, match="database name"):
        Warehouse(spark, "a; DROP DATABASE b")
