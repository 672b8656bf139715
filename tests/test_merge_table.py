import pytest

from ringplan.filesystem import Location
from ringplan.sinks.merge_table import (
    MergeTable,
    sum_by_key,
    month_partition,
    upsert_by_key,
)
from tests.support import SimulatedCrash, assert_rows_equal, day, make_df

SCHEMA = "name string, day date, calls bigint"
KEY = ["name", "day"]
JANUARY = day("2025-01-05")
FEBRUARY = day("2025-02-05")
FIRST_LOAD = [("a", JANUARY, 1), ("a", FEBRUARY, 2), (None, None, 3)]


def open_table(spark, path):
    return MergeTable(spark, str(path), SCHEMA, month_partition("day"))


def add(table, batch_id, *rows):
    table.merge(batch_id, make_df(SCHEMA, rows), sum_by_key(KEY))


@pytest.fixture
def table(spark, tmp_path):
    merge_table = open_table(spark, tmp_path)
    add(merge_table, "first", *FIRST_LOAD)
    return merge_table


def test_merge_is_idempotent_and_records_batch_ids(table):
    for _ in range(2):
        add(table, "second", ("a", JANUARY, 10), (None, None, 10), ("b", JANUARY, 10))
    add(table, "empty")
    assert_rows_equal(
        table.read(),
        [("a", JANUARY, 11), ("a", FEBRUARY, 2), (None, None, 13), ("b", JANUARY, 10)],
    )
    assert table.applied_batches() == ["empty", "first", "second"]


def test_only_affected_partitions_are_rewritten(table, tmp_path):
    february_files = set((tmp_path / "rows" / "part=2025-02").iterdir())
    table.merge(
        "second",
        make_df(SCHEMA, [("a", JANUARY, 7), (None, None, 8)]),
        upsert_by_key(KEY),
    )
    assert_rows_equal(
        table.read(), [("a", JANUARY, 7), ("a", FEBRUARY, 2), (None, None, 8)]
    )
    assert set((tmp_path / "rows" / "part=2025-02").iterdir()) == february_files
    assert not list((tmp_path / "staged").iterdir())


def test_empty_table_supports_read_and_merge(spark, tmp_path):
    table = open_table(spark, tmp_path)
    assert table.read().columns == ["name", "day", "calls"]
    add(table, "nothing")
    assert_rows_equal(table.read(), [])
    add(table, "first", *FIRST_LOAD)
    assert_rows_equal(table.read(), FIRST_LOAD)


def crash_before_write(patch, marker):
    original_write_text = Location.write_text

    def write_or_crash(location, text=""):
        if location.path.endswith(marker):
            raise SimulatedCrash
        original_write_text(location, text)

    patch.setattr(Location, "write_text", write_or_crash)


def test_merge_does_not_overwrite_untracked_data(spark, tmp_path):
    make_df(SCHEMA, FIRST_LOAD).write.parquet(str(tmp_path / "rows"))
    with pytest.raises(FileExistsError, match="no record"):
        add(open_table(spark, tmp_path), "first", ("b", JANUARY, 5))
    assert_rows_equal(spark.read.parquet(str(tmp_path / "rows")), FIRST_LOAD)


def test_uncommitted_initial_load_is_ignored(spark, tmp_path, monkeypatch):
    table = open_table(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_write(patch, "applied/first")
        add(table, "first", *FIRST_LOAD)
    assert_rows_equal(table.read(), [])
    add(table, "other", ("b", JANUARY, 5))
    add(table, "first", *FIRST_LOAD)
    assert_rows_equal(table.read(), [*FIRST_LOAD, ("b", JANUARY, 5)])


@pytest.mark.parametrize("moment", ["staging", "replacing", "recording"])
def test_interrupted_merge_is_applied_exactly_once(
    spark, table, tmp_path, monkeypatch, moment
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_write(
            patch, "_complete" if moment == "staging" else "applied/second"
        )
        add(table, "second", ("a", JANUARY, 10))
    if moment == "replacing":
        # Simulate a crash after Spark deletes a partition but before it moves the replacement into place.
        for file in (tmp_path / "rows" / "part=2025-01").iterdir():
            file.unlink()

    reopened_table = open_table(spark, tmp_path)
    add(reopened_table, "third", ("a", JANUARY, 100))
    add(reopened_table, "second", ("a", JANUARY, 10))
    assert_rows_equal(reopened_table.read(), [("a", JANUARY, 111), *FIRST_LOAD[1:]])


@pytest.mark.parametrize("batch_id", ["", "..", "a/b"])
def test_rejects_path_unsafe_batch_ids(spark, tmp_path, batch_id):
    with pytest.raises(ValueError, match="batch id"):
        add(open_table(spark, tmp_path), batch_id)
