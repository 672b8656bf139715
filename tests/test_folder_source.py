import os
from datetime import UTC, datetime

import pytest
from pyspark.sql import datasource as ds

from ringplan.sources import folder_source
from ringplan.sources.folder_source import FORMAT, FolderSource, register_folder_source
from tests.support import assert_rows_equal, drop, make_df, physical_plan, collect_rows

FILES = [
    ("_manual.csv", 3, datetime(2024, 1, 1)),
    (".hidden", 1, datetime(2024, 1, 2)),
    ("empty.csv", 0, datetime(2024, 1, 3)),
    ("São Paulo 100%.csv", 7, datetime(2024, 1, 4, 12, 30)),
    ("notes.txt", 5, datetime(1969, 12, 31)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    register_folder_source(spark)
    path = tmp_path_factory.mktemp("drop")
    drop(path, {name: "x" * size for name, size, _ in FILES} | {"old/inner.csv": "x"})
    for name, _, modified_at in FILES:
        os.utime(path / name, (0, modified_at.replace(tzinfo=UTC).timestamp()))
    return str(path)


def read_file_names(reader):
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return sorted(
        name for batch in batches for name in batch["source_file"].to_pylist()
    )


@pytest.mark.parametrize(
    "options", [{"listing": "bulk"}, {"listing": "shared", "tasks": 3}]
)
def test_every_top_level_file_is_listed_once(spark, folder, options):
    listing_df = spark.read.load(folder, FORMAT, **options)
    assert_rows_equal(listing_df, FILES)
    assert listing_df.rdd.getNumPartitions() == options.get("tasks", 1)


@pytest.mark.parametrize("listing", ["bulk", "shared"])
@pytest.mark.parametrize(
    ("condition", "is_pushed"),
    [
        (
            "source_file LIKE '%.csv' AND source_file NOT LIKE 'e%' AND source_file > 'S'",
            True,
        ),
        (
            "source_file IN ('empty.csv', 'absent', 'old', 'old/inner.csv', '', '..') AND size <= 0",
            True,
        ),
        ("source_file = 'notes.txt'", True),
        ("modified_at >= TIMESTAMP_NTZ'2024-01-02 00:00:00' AND size != 1", True),
        ("size = 0 OR length(source_file) = 7", False),
        ("source_file NOT IN ('notes.txt', 'empty.csv')", False),
    ],
)
def test_filter_pushdown_matches_spark_filtering(
    spark, folder, listing, condition, is_pushed
):
    filtered_df = spark.read.load(
        folder, FORMAT, listing=listing, pushdown=True
    ).filter(condition)
    assert ("Filter " not in physical_plan(filtered_df)) == is_pushed
    expected = collect_rows(
        make_df(filtered_df.schema.toDDL(), FILES).filter(condition)
    )
    assert expected
    assert_rows_equal(filtered_df, expected)


def test_listing_is_reusable_across_queries(spark, folder):
    listing_df = spark.read.load(folder, FORMAT)
    assert [listing_df.filter("size = 0").count(), listing_df.count()] == [
        1,
        len(FILES),
    ]


def test_file_name_filter_skips_directory_scan(folder, monkeypatch):
    monkeypatch.delattr(os, "scandir")
    reader = FolderSource({"path": folder, "pushdown": "true"}).reader(None)
    assert (
        reader.pushFilters([ds.In(("source_file",), ("notes.txt", "absent", None))])
        == []
    )
    assert read_file_names(reader) == ["notes.txt"]


@pytest.mark.parametrize("listing", ["bulk", "shared"])
def test_large_listing_is_paginated(folder, monkeypatch, listing):
    monkeypatch.setattr(folder_source, "_FILES_PER_PAGE", 2)
    reader = FolderSource({"path": folder, "listing": listing, "tasks": "1"}).reader(
        None
    )
    assert max(len(batch) for batch in reader.read(*reader.partitions())) == 2
    assert read_file_names(reader) == sorted(name for name, _, _ in FILES)


def test_stream_offset_is_stable_until_folder_changes(tmp_path):
    stream_reader = FolderSource({"path": str(tmp_path)}).streamReader(None)
    os.utime(tmp_path, (0, 1000))
    idle_offset = stream_reader.latestOffset()
    assert idle_offset == stream_reader.latestOffset() != stream_reader.initialOffset()
    (tmp_path / "new.csv").touch()
    assert stream_reader.latestOffset() != idle_offset


def test_rejects_unknown_listing_mode(folder):
    with pytest.raises(ValueError, match="bulk or shared"):
        FolderSource({"path": folder, "listing": "fast"}).reader(None)
