import random

import pytest
from pyspark.sql.functions import expr

from ringplan.sinks.exports import (
    export_table,
    publish_version,
    read_versions,
    store_table,
)
from ringplan.sources.sheets import read_sheet, read_snapshot
from tests.support import assert_rows_equal, day, make_df


def test_csv_round_trip_is_lossless(tmp_path):
    # Synthetic edge cases that often break CSV parsing, plus random combinations of special characters.
    rng = random.Random(5)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "é",
        "窓",
        "x",
        "\N{BYTE ORDER MARK}",
    ]
    texts = [None, "", '""', "NA", "null", "\\N", " padded ", "x" * 50_000, *tokens]
    texts += ["".join(rng.choices(tokens, k=rng.randrange(1, 8))) for _ in range(500)]
    rows = [
        (text, 2**63 - 1 - i, day("2025-01-01"), text) for i, text in enumerate(texts)
    ]
    rows += [(None, None, None, None)] * 2
    df = make_df("name string, id bigint, start_date date, notes string", rows)
    assert_rows_equal(store_table(df, str(tmp_path / "out"), "csv"), rows)


def test_read_sheet_handles_bom_and_crlf(spark, tmp_path):
    (tmp_path / "sheet.csv").write_bytes(
        '\N{BYTE ORDER MARK}id,name\r\n1,"two\nlines"\r\n2,plain\r\n3,\r\n'.encode()
    )
    sheet_df = read_sheet(spark, str(tmp_path / "sheet.csv"), "id int, name string")
    assert_rows_equal(sheet_df, [(1, "two\nlines"), (2, "plain"), (3, None)])


@pytest.mark.parametrize("header", ["name,id", "id", "id,name,extra", "ID,name"])
def test_read_snapshot_rejects_header_schema_mismatch(spark, tmp_path, header):
    (tmp_path / "sheet.csv").write_text(f"{header}\n")
    with pytest.raises(ValueError, match="the schema declares"):
        read_snapshot(spark, str(tmp_path / "sheet.csv"), "id int, name string")


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_export_overwrites_previous_export(tmp_path, file_format):
    export_table(make_df("n int", [(1,), (2,)]), str(tmp_path), file_format)
    assert_rows_equal(
        store_table(make_df("n int", [(3,)]), str(tmp_path), file_format), [(3,)]
    )
    assert_rows_equal(store_table(make_df("n int", []), str(tmp_path), file_format), [])


def test_export_does_not_overwrite_unrelated_files(tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            export_table(make_df("n int", [(1,)]), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def publish(folder, channel, as_of, *values):
    return publish_version(
        make_df("n int", [(value,) for value in values]),
        str(folder),
        channel,
        day(as_of),
    )


def read_published_versions(spark, folder):
    return read_versions(spark, str(folder), "n int").select("version_name", "n")


def test_publish_overwrites_only_matching_channel_and_month(spark, tmp_path):
    assert_rows_equal(read_published_versions(spark, tmp_path / "nothing"), [])
    publish(tmp_path, "voice", "2025-01-31", 1)
    publish(tmp_path, "voice", "2025-02-01", 2, 3)
    publish(tmp_path, "chat", "2025-02-01", 4)
    assert_rows_equal(publish(tmp_path, "voice", "2025-02-28", 5), [(5,)])
    unchanged_rows = [
        ("voice_forecasts_2025-01-15", 1),
        ("chat_forecasts_2025-02-15", 4),
    ]
    assert_rows_equal(
        read_published_versions(spark, tmp_path),
        [*unchanged_rows, ("voice_forecasts_2025-02-15", 5)],
    )
    publish(tmp_path, "voice", "2025-02-28")
    assert_rows_equal(read_published_versions(spark, tmp_path), unchanged_rows)


def test_failed_publish_preserves_existing_version(spark, tmp_path):
    publish(tmp_path, "voice", "2025-02-01", 1)
    failing_df = spark.range(0, 4, numPartitions=4).select(
        expr("if(id < 3, 2, raise_error('stopped'))").alias("n")
    )
    with pytest.raises(Exception, match="stopped"):
        publish_version(failing_df, str(tmp_path), "voice", day("2025-02-02"))
    assert_rows_equal(
        read_published_versions(spark, tmp_path), [("voice_forecasts_2025-02-15", 1)]
    )


def test_publish_rejects_invalid_channel_name(tmp_path):
    with pytest.raises(ValueError, match="plain word"):
        publish(tmp_path, "../voice", "2025-02-01", 1)
