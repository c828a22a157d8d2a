"""Check that table writes are atomic and never delete existing files."""

from contextlib import nullcontext
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from billmill.schema import LONG, TEXT, build_schema
from billmill.session import WIDE_ROW_SETTINGS, default_settings
from billmill.sources.database import DatabaseTable
from billmill.sources.files import Folder
from billmill.sources.layout import TableLayout
from billmill.sources.tables import (
    MAX_FOLDERS,
    Batch,
    KeyedTable,
    StaleWriteError,
    Table,
)
from billmill.workspace import (
    materialize,
    passing_results,
    run_concurrently,
    get_shared_folder,
)
from tests.support import with_injected_failure, get_file_mtimes, settings, values

ID_NAME_SCHEMA = build_schema(id=LONG, name=TEXT)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), ID_NAME_SCHEMA)


def test_missing_table_reads_as_empty_only_with_declared_schema(spark, tmp_path):
    assert Table(spark, tmp_path, ID_NAME_SCHEMA).read().schema == ID_NAME_SCHEMA
    assert Table(spark, tmp_path, ID_NAME_SCHEMA).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_create_preserves_rows_and_clear_preserves_schema(spark, tmp_path, pairs):
    table = Table(spark, tmp_path, ID_NAME_SCHEMA)
    table.append(pairs((1, "a")).select("id"))
    table.create()
    assert values(table.read()) == [(1, None)]
    table.clear()
    assert Table(spark, tmp_path).read().schema == ID_NAME_SCHEMA
    assert table.read().isEmpty()


def test_self_overwrite_preserves_existing_snapshots(spark, tmp_path, pairs):
    table = Table(
        spark, tmp_path, layout=TableLayout(partition_by=("name",), cluster_by=("id",))
    )
    table.append(pairs((1, "a"), (2, None)))
    table.append(pairs((3, "a")))
    snapshot_df = table.read()
    mtimes_before = get_file_mtimes(tmp_path)
    table.replace(snapshot_df.filter("id > 1"))
    assert values(table.read()) == [(2, None), (3, "a")]
    assert values(snapshot_df, "id") == [1, 2, 3]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert len(table.unused_folders()) == 2


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_and_settings_unchanged(
    spark, tmp_path, pairs, write
):
    table = Table(spark, tmp_path)
    table.append(pairs((1, "a")))
    with settings(spark, dict.fromkeys(WIDE_ROW_SETTINGS)):
        with pytest.raises(Exception, match="made-up failure"):
            write(table, pairs((2, "b")).union(with_injected_failure(pairs((3, "c")))))
        assert all(spark.conf.get(key, None) is None for key in WIDE_ROW_SETTINGS)
    assert values(table.read()) == [(1, "a")]


def test_default_settings_do_not_override_session_settings(spark):
    with settings(spark, {"made.up.chosen": "mine"}):
        with default_settings(
            spark, {"made.up.chosen": "default", "made.up.open": "default"}
        ):
            assert [
                spark.conf.get(f"made.up.{name}") for name in ("chosen", "open")
            ] == ["mine", "default"]
        assert [
            spark.conf.get(f"made.up.{name}", None) for name in ("chosen", "open")
        ] == ["mine", None]


def test_compaction_by_path_preserves_layout(spark, tmp_path, pairs):
    table = Table(
        spark, tmp_path, layout=TableLayout(partition_by=["name"], sort_by=["id"])
    )
    table.append(pairs((1, "a")))
    Table(spark, tmp_path).compact()
    table.append(pairs((2, "b")))
    assert values(table.read()) == [(1, "a"), (2, "b")]
    assert all("/name=" in path for path in table.read().inputFiles())


def test_batch_append_is_idempotent_across_compaction(spark, tmp_path, pairs):
    table = Table(spark, tmp_path)
    table.append(pairs((1, "a")), Batch("job", 0))
    table.append(pairs((2, "b")), Batch("job", 1))
    table.compact()
    assert values(table.append(pairs((9, "z")), Batch("job", 1))) == [(2, "b")]
    assert values(table.read(), "id") == [1, 2]


def test_commit_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("commit", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("commit", "second")
    assert folder.read_text("commit") == "first"


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, tmp_path, pairs):
    pairs((1, "a"), (2, "a"), (3, "b"), (4, None), (5, "c")).write.parquet(
        f"{tmp_path}/start"
    )
    mtimes_before = get_file_mtimes(tmp_path / "start")
    table = KeyedTable(spark, tmp_path / "table", ["name"], ID_NAME_SCHEMA)
    table.adopt(f"{tmp_path}/start")
    table.put(pairs((6, "a"), (7, None)), clearing=pairs((0, "b"), (0, "a")))
    assert values(table.read()) == [(5, "c"), (6, "a"), (7, None)]
    table.put(pairs((8, "b"), (9, None)))
    table.compact()
    assert values(table.read()) == [(5, "c"), (6, "a"), (8, "b"), (9, None)]
    assert get_file_mtimes(tmp_path / "start") == mtimes_before


def test_conflicting_write_raises_stale_write_error(spark, tmp_path, pairs):
    table = Table(spark, tmp_path / "a b", ID_NAME_SCHEMA)

    def simulate_concurrent_append(df):
        Table(spark, table.path).append(pairs((1, "a")))
        return df

    with pytest.raises(StaleWriteError):
        table.rewrite(simulate_concurrent_append)
    stale_df = table.read()
    table.append(pairs((2, "b")))
    with pytest.raises(StaleWriteError):
        table.replace(stale_df)
    table.compact()
    with pytest.raises(StaleWriteError):
        table.replace(stale_df)
    assert values(table.read(), "id") == [1, 2]


def test_reads_have_bounded_folder_count_and_no_joins_over_fifty_batches(
    spark, tmp_path
):
    table = KeyedTable(spark, tmp_path, ["id"], ID_NAME_SCHEMA)
    expected = {}
    for batch_id in range(50):
        key = batch_id if batch_id % 5 else batch_id // 2
        write = table.append if batch_id % 5 else table.put
        write(
            spark.sql(f"SELECT {key}L AS id, '{batch_id}' AS name"),
            Batch("stream", batch_id),
        )
        expected[key] = str(batch_id)
        assert (
            len({path.rpartition("/")[0] for path in table.read().inputFiles()})
            <= MAX_FOLDERS
        )
    assert values(table.read()) == sorted(expected.items())
    assert "Join" not in table.read()._jdf.queryExecution().executedPlan().toString()


def test_only_temporary_results_are_cleaned_up(spark):
    retained_df = materialize(spark.range(3), "x")
    with passing_results(spark):
        (temp_files,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "x").inputFiles()
        )
    assert (
        not Folder(spark, temp_files[0].rpartition("/")[0]).exists(".")
        and retained_df.count() == 3
    )


def test_materialize_writes_to_shared_folder(spark):
    paths = materialize(spark.range(3), "x").inputFiles()
    assert all(get_shared_folder(spark).removeprefix("file:") in path for path in paths)


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_database_table_uses_partitioned_reads_and_never_overwrites(
    spark, pairs, monkeypatch
):
    """Check the calls to Spark's JDBC source without a real database. The URL and password are dummy values."""
    reads, writes = [], []

    def mock_jdbc_read(_, url, name, **options):
        reads.append(options)
        return (
            pairs((5, "a"), (90, "b"))
            if name == "ledger"
            else spark.createDataFrame([(5, 90)])
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", mock_jdbc_read)
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda _, url, name, mode, options: writes.append((mode, options)),
    )
    table = DatabaseTable(
        spark,
        "jdbc:postgresql://db.example/billing",
        "ledger",
        ID_NAME_SCHEMA,
        {"password": "made-up"},
        4,
    )
    table.append(pairs((1, "a")))
    assert values(table.read(), "id") == [5, 90]
    assert [(mode, options["numPartitions"]) for mode, options in writes] == [
        ("append", "4"),
        ("ignore", "4"),
    ]
    assert [
        reads[-1][key]
        for key in ("column", "lowerBound", "upperBound", "numPartitions")
    ] == ["id", 5, 91, 4]
    assert "made-up" not in repr(table)


def test_database_column_names_are_preserved_on_write(spark, monkeypatch):
    """Check column name mapping with mocked JDBC calls and a dummy URL."""
    stored_df = spark.createDataFrame([(1, "SIM")], ["id", "cobra?"])
    written_columns = []
    bounds_df = spark.createDataFrame([(1, 1)])
    monkeypatch.setattr(
        DataFrameReader,
        "jdbc",
        lambda _, url, name, **options: stored_df if name == "ledger" else bounds_df,
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda writer, *args: written_columns.append(writer._df.columns),
    )
    table = DatabaseTable(
        spark,
        "jdbc:postgresql://db.example/billing",
        "ledger",
        build_schema(id=LONG, cobra=TEXT),
    )
    assert values(table.read(), "cobra") == ["SIM"]
    table.append(table.read())
    assert written_columns[-1] == ["id", "cobra?"]


@pytest.mark.parametrize("fails", [False, True])
def test_database_upsert_deletes_and_inserts_in_one_transaction(
    spark, pairs, monkeypatch, fails
):
    """Check the statement order using a mock connection and a dummy URL."""
    operations, connection = [], Mock()

    def mock_execute_update(statement):
        operations.append(statement.split()[0])
        if fails and operations[-1] == "INSERT":
            raise OSError("made-up failure")

    connection.createStatement().executeUpdate = mock_execute_update
    connection.commit, connection.rollback = lambda: operations.append(
        "commit"
    ), lambda: operations.append("rollback")
    monkeypatch.setattr(DatabaseTable, "_connect", lambda _: connection)
    monkeypatch.setattr(DataFrameReader, "jdbc", lambda *args, **options: pairs())
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda _, url, name, *args: operations.append(name[:7])
    )
    with pytest.raises(OSError) if fails else nullcontext():
        DatabaseTable(
            spark, "jdbc:postgresql://db.example/billing", "ledger", ID_NAME_SCHEMA
        ).put(pairs(), pairs((1, "a")))
    expected_outcome = "rollback" if fails else "commit"
    assert (
        operations
        == ["CREATE", "commit"] * 2
        + ["ledger_"] * 2
        + ["DELETE", "INSERT", expected_outcome]
        + ["DROP", "commit"] * 2
    )
