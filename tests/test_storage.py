from shutil import copytree
from threading import Barrier
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit

from flightops import Database, open_tables
from flightops.airport import TERMINAL
from flightops.presets import CLOCK
from flightops.session import map_in_parallel
from flightops.sources.literals import create_local_df
from flightops.storage import files, scratch
from flightops.storage.versions import ConcurrentWriteError
from tests.support.plans import get_physical_plan
from tests.support.tables import assert_same_rows, row, collect_tuples, write_tables


@pytest.fixture
def database(spark, tmp_path):
    return Database.create(spark, str(tmp_path / "base de datos ñ 100%"))


def test_missing_directory_raises_and_missing_table_is_empty(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_tables(spark, str(tmp_path / "missing"))
    passes_df = open_tables(spark, str(tmp_path))["pase_abordar"]
    assert passes_df.isEmpty() and dict(passes_df.dtypes)["validado"] == "tinyint"


def test_transaction_is_atomic_across_tables(spark, database):
    with pytest.raises(ZeroDivisionError), database.transaction() as txn:
        txn.append("a", spark.range(3))
        assert "a" not in database.snapshot()
        raise ZeroDivisionError
    assert database.snapshot().version == 0

    with database.transaction() as txn:
        txn.append("a", spark.range(2))
        txn.append("b", spark.range(1))
    assert [database.snapshot()[name].count() for name in "ab"] == [2, 1]


def test_concurrent_writes_to_different_tables_succeed(spark, database):
    def write(table):
        with Database(spark, database.root).transaction() as txn:
            txn.append(table, spark.range(2))
            txn.progress[table] = 1
            commit_barrier.wait(timeout=120)

    commit_barrier = Barrier(4)
    map_in_parallel(write, "abcd")
    tables = database.snapshot()
    assert [tables[name].count() for name in "abcd"] == [
        2
    ] * 4 and tables.progress == dict.fromkeys("abcd", 1)


def test_concurrent_write_to_same_table_rejects_later_commit(spark, database):
    with pytest.raises(ConcurrentWriteError), database.transaction() as slow_txn:
        with Database(spark, database.root).transaction() as fast_txn:
            fast_txn.append("a", spark.range(1))
        slow_txn.append("a", spark.range(5))
    assert database.snapshot()["a"].count() == 1


def test_upsert_rewrites_only_affected_files(spark, database):
    with database.transaction() as txn:
        txn.append(
            "a", spark.range(40, numPartitions=4).withColumn("value", lit("old"))
        )
    before_df = database.snapshot()["a"]
    with database.transaction() as txn:
        txn.upsert("a", spark.range(39, 41).withColumn("value", lit("new")), ["id"])
    after_df = database.snapshot()["a"]
    assert_same_rows(
        collect_tuples(after_df), [(n, "old" if n < 39 else "new") for n in range(41)]
    )
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 3
    assert before_df.filter("value = 'old'").count() == 40


def test_compaction_merges_small_files_and_keeps_large_ones(spark, database):
    with database.transaction() as txn:
        txn.append("a", spark.range(5000, numPartitions=1))
        txn.append("a", spark.range(5000, 5010, numPartitions=5))
    before_df = database.snapshot()["a"]
    with database.transaction() as txn:
        txn.compact("a", smaller_than=2000)
    after_df = database.snapshot()["a"]
    assert_same_rows(collect_tuples(after_df), collect_tuples(before_df))
    assert (
        len(after_df.inputFiles()) == 2
        and len(set(after_df.inputFiles()) & set(before_df.inputFiles())) == 1
    )


def test_branch_writes_do_not_modify_source_database(spark, tmp_path):
    source_root = write_tables(tmp_path / "origin", {"terminal": [row("terminal", 1)]})
    files_before = files.list_folder(spark, source_root)
    branch = Database(spark, source_root).branch(str(tmp_path / "branch"))
    with branch.transaction() as txn:
        txn.upsert(
            "terminal",
            txn.before["terminal"].withColumn("nombre", lit("Norte")),
            ["id"],
        )
    assert collect_tuples(open_tables(spark, branch.root)["terminal"], "nombre") == [
        ("Norte",)
    ]
    assert collect_tuples(open_tables(spark, source_root)["terminal"], "nombre") == [
        ("x",)
    ]
    assert files.list_folder(spark, source_root) == files_before


def test_copied_database_reads_its_own_files(spark, tmp_path):
    database = Database.create(spark, str(tmp_path / "first ñ"))
    for df in (spark.range(40, numPartitions=4), spark.range(39, 41)):
        with database.transaction() as txn:
            txn.upsert("a", df, ["id"])
    copied_df = open_tables(
        spark, str(copytree(tmp_path / "first ñ", tmp_path / "second"))
    )["a"]
    assert copied_df.count() == 41 and all(
        "/second/" in file for file in copied_df.inputFiles()
    )


def test_upsert_preserves_partition_column(spark, tmp_path):
    df = create_local_df(
        spark,
        [(n, name, CLOCK) for n, name in enumerate(["Norte", "Norte", "Sur"])],
        TERMINAL.ddl,
    )
    df.coalesce(1).write.partitionBy("nombre").parquet(
        str(tmp_path / "terminal.parquet")
    )
    with Database(spark, str(tmp_path)).transaction() as txn:
        txn.upsert(
            "terminal",
            create_local_df(spark, [(1, "Este", CLOCK)], TERMINAL.ddl),
            ["id"],
        )
    updated_df = open_tables(spark, str(tmp_path))["terminal"]
    assert sorted(collect_tuples(updated_df, "id", "nombre")) == [
        (0, "Norte"),
        (1, "Este"),
        (2, "Sur"),
    ]


def test_append_preserves_existing_files_and_partition_pruning(spark, tmp_path):
    def create_terminals_df(*rows):
        return create_local_df(
            spark, [(*values, CLOCK) for values in rows], TERMINAL.ddl
        )

    create_terminals_df((1, "Norte"), (2, "Sur")).write.partitionBy("nombre").parquet(
        str(tmp_path / "terminal.parquet")
    )
    database = Database(spark, str(tmp_path))
    files_before = database.snapshot()["terminal"].inputFiles()
    for new_row in ((3, "Sur"), (4, "Este: 100%")):
        with database.transaction() as txn:
            txn.append("terminal", create_terminals_df(new_row))
    after_df = database.snapshot()["terminal"]
    assert (
        set(files_before) < set(after_df.inputFiles())
        and after_df.columns == TERMINAL.names
    )
    assert "PartitionFilters: []" not in get_physical_plan(
        after_df.filter("nombre = 'Sur'")
    )

    with database.transaction() as txn:
        txn.upsert("terminal", create_terminals_df((1, "Sur"), (4, "Oeste")), ["id"])
        txn.compact("terminal")
    compacted_df = database.snapshot()["terminal"]
    assert sorted(collect_tuples(compacted_df, "id", "nombre")) == [
        (1, "Sur"),
        (2, "Sur"),
        (3, "Sur"),
        (4, "Oeste"),
    ]
    assert sorted(file.split("/")[-2] for file in compacted_df.inputFiles()) == [
        "nombre=Oeste",
        "nombre=Sur",
    ]


def test_compaction_merges_patches_into_base_files_only_above_threshold(
    spark, database
):
    def patch_and_compact(ids_df, value):
        with database.transaction() as txn:
            txn.patch("a", ids_df.withColumn("value", lit(value)), ["id"])
            txn.compact("a", smaller_than=5000)
        return database.snapshot()

    with database.transaction() as txn:
        txn.append(
            "a", spark.range(20_000, numPartitions=4).withColumn("value", lit(0))
        )
    patch_and_compact(spark.range(0, 20_000, 200, 1), 1)
    tables = patch_and_compact(spark.range(0, 20_001, 400, 1), 2)
    assert (
        tables.layouts["a"].paths == txn.layouts["a"].paths
        and len(tables.layouts["a"].patches) == 1
    )
    assert dict(collect_tuples(tables["a"].groupBy("value").count())) == {
        0: 19_900,
        1: 50,
        2: 51,
    }

    tables = patch_and_compact(spark.range(10_000), 3)
    assert not tables.layouts["a"].patches
    assert dict(collect_tuples(tables["a"].groupBy("value").count())) == {
        0: 9_950,
        1: 25,
        2: 26,
        3: 10_000,
    }


def test_replaced_files_are_listed_as_unused(spark, database):
    assert database.unused_files().isEmpty()
    with database.transaction() as txn:
        txn.append("a", spark.range(40, numPartitions=4))
    files_before = set(database.snapshot()["a"].inputFiles())
    with database.transaction() as txn:
        txn.upsert("a", spark.range(1), ["id"])
    [replaced_file] = files_before - set(database.snapshot()["a"].inputFiles())
    assert collect_tuples(database.unused_files(), "path") == [
        (files.path_of(replaced_file),)
    ]


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get(scratch.CHECKPOINT_DIR_KEY) in scratch.make_scratch_folder(
        spark, "test"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    session = Mock(
        **{
            "sparkContext.master": master,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_scratch_root(session)
