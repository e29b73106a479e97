"""Tests for the keyed Parquet table and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.odd_tables import FEB, JAN, MAR, create_df
from tillstar import CALENDAR, Dataset
from tillstar.operators.screening import MissingColumnsError
from tillstar.session import run_concurrently
from tillstar.sources.files import StagedWrite, Location
from tillstar.sources.scratch import materialize, scratch_step, get_checkpoint_dir
from tillstar.sources.tables import BY_DAY, BY_MONTH, Table

SCHEMA = "date_id date, id int, value string"
STORED_ROWS = [(JAN, 1, "a"), (JAN, 2, "b"), (FEB, 1, "c")]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(
        Location(spark, tmp_path / "a table"),
        StructType.fromDDL(SCHEMA),
        ["date_id", "id"],
        BY_MONTH,
    )
    assert table.read().isEmpty() and table.create(
        create_df(spark, STORED_ROWS, SCHEMA)
    )
    return table


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_upsert_rewrites_only_affected_partitions(spark, table):
    original_df = table.read()
    february_files = table.read(["2021-02-01"]).inputFiles()
    assert table.upsert(create_df(spark, [(JAN, 1, None), (MAR, 1, "d")], SCHEMA)) == [
        "2021-01-01",
        "2021-03-01",
    ]
    assert collect_sorted_rows(table.read()) == [
        (JAN, 1, None),
        (JAN, 2, "b"),
        (FEB, 1, "c"),
        (MAR, 1, "d"),
    ]
    assert table.read(["2021-02-01"]).inputFiles() == february_files
    assert collect_sorted_rows(original_df) == STORED_ROWS
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "part=2021-01-01"
    ]


def test_upsert_appends_new_rows_and_skips_unchanged_rows(spark, table):
    original_files = set(table.read().inputFiles())
    for rows in ([], STORED_ROWS):
        table.upsert(create_df(spark, rows, SCHEMA))
    assert (
        set(table.read().inputFiles()) == original_files
        and len((table.location / "versions").names()) == 1
    )
    table.upsert(create_df(spark, [*STORED_ROWS, (JAN, 3, "d")], SCHEMA))
    assert original_files < set(table.read().inputFiles()) and collect_sorted_rows(
        table.read()
    ) == sorted([*STORED_ROWS, (JAN, 3, "d")])


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_upsert_applies_deletes_and_keeps_latest_record(
    spark, table, settings, threshold
):
    changes = [
        (JAN, 1, "new", 1),
        (JAN, 1, "a", 2),
        (JAN, 2, "gone", 1),
        (FEB, 1, "gone", 1),
        (MAR, 1, "gone", 1),
    ]
    with settings({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        table.upsert(
            create_df(spark, changes, f"{SCHEMA}, lot int"),
            latest_by="lot",
            deleted="value = 'gone'",
        )
    assert collect_sorted_rows(table.read()) == STORED_ROWS[
        :1
    ] and table.partitions() == ["2021-01-01"]


def test_staged_write_commits_all_files_or_none(spark, tmp_path):
    folder = Location(spark, tmp_path)
    (folder / "taken").write_text("first")
    with pytest.raises(FileExistsError), StagedWrite() as staged_write:
        (folder / "free").write_text("", staged_write)
        (folder / "taken").write_text("second", staged_write)
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["taken"] and (
        folder / "taken"
    ).read_text() == "first"


def test_create_is_noop_when_table_exists(spark, table):
    assert not table.create(create_df(spark, [(MAR, 9, "z")], SCHEMA))
    assert collect_sorted_rows(table.read()) == STORED_ROWS


def test_reopened_table_keeps_original_partitioning(spark, table):
    reopened = Table(table.location, table.schema, table.key, BY_DAY)
    reopened.upsert(create_df(spark, [(FEB, 1, "z")], SCHEMA))
    assert collect_sorted_rows(reopened.read()) == [*STORED_ROWS[:2], (FEB, 1, "z")]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = table.read().withColumn(
        "value", F.when(F.col("id") == 2, F.raise_error("broken"))
    )
    with pytest.raises(PySparkException, match="broken"):
        table.upsert(failing_df, marks={"batch": 1})
    assert (collect_sorted_rows(table.read()), table.marks) == (STORED_ROWS, {})


def test_error_after_upsert_rolls_back_rows_and_marks(spark, table):
    with pytest.raises(KeyError), table.restored_on_error():
        table.upsert(create_df(spark, [(MAR, 1, "d")], SCHEMA), marks={"batch": 1})
        raise KeyError
    assert (collect_sorted_rows(table.read()), table.marks) == (STORED_ROWS, {})


def test_partition_overwrite_preserves_other_partitions(spark, table):
    with pytest.raises(ValueError, match="2021-01-01"):
        table.overwrite(create_df(spark, [(JAN, 3, "z")], SCHEMA), ["2021-02-01"])
    table.overwrite(create_df(spark, [], SCHEMA), ["2021-02-01"])
    assert collect_sorted_rows(table.read()) == STORED_ROWS[:2]


def test_repeated_inserts_trigger_partition_compaction(spark, table):
    table.max_pieces = 2
    new_rows = [(FEB, 2, "d"), (FEB, 3, "e")]
    for row in new_rows:
        table.upsert(create_df(spark, [row], SCHEMA))
    assert (
        collect_sorted_rows(table.read()) == STORED_ROWS + new_rows
        and len(table.read(["2021-02-01"]).inputFiles()) == 1
    )


def test_conflicting_writer_fails_without_undoing_first_commit(
    spark, table, monkeypatch
):
    original_write = table._write

    def write_after_concurrent_commit(*args, **kwargs):
        Table(table.location, table.schema, table.key).upsert(
            create_df(spark, [(MAR, 1, "first")], SCHEMA)
        )
        return original_write(*args, **kwargs)

    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError), table.restored_on_error():
        table.upsert(create_df(spark, [(JAN, 1, "second")], SCHEMA))
    assert collect_sorted_rows(table.read()) == [*STORED_ROWS, (MAR, 1, "first")]


def test_extract_with_missing_column_is_rejected(spark, tiny, tmp_path):
    tiny.calendar.drop("mois_num").write.parquet(str(tmp_path / "dim_temps.parquet"))
    with pytest.raises(MissingColumnsError, match="mois_num"):
        Dataset(spark, tmp_path).read(CALENDAR)


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    note = Location(spark, tmp_path) / "note.txt"
    note.write_text("é")
    with pytest.raises(FileExistsError):
        note.write_text("other")
    assert note.read_text() == "é" and Location(spark, tmp_path).names() == ["note.txt"]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_step_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_step(spark):
        (thread_df,) = run_concurrently(spark, [lambda: materialize(outer_df)])
        assert thread_df.count() == 3
    assert not any(Location(spark, file).exists() for file in thread_df.inputFiles())
    assert outer_df.count() == materialize(outer_df).count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
