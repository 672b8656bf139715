import html
import io
import re
import zipfile
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from ringplan.plans.voice_volumes import VolumeTable, read_volumes, read_workbooks
from ringplan.queries import folders
from ringplan.sources.drop_folder import DropFolder
from ringplan.sources.folders import read_folder
from tests.support import (
    assert_rows_equal,
    data_dir,
    days,
    make_df,
    collect_rows,
    run_sql,
    make_volumes_df,
)
from tests.workbook_writer import make_rows_xml, make_workbook, make_workbook_from_xml

HEADER = ("date", "Staff_group", "volume")
FIRST, SECOND, THIRD = days("2025-01-01", "2025-01-03")


def drop(spark, path, files):
    path.mkdir()
    for name, content in files.items():
        (path / name).write_bytes(content)
    return DropFolder(spark, str(path))


def read(spark, tmp_path, files):
    folder = drop(spark, tmp_path / "drop", files)
    return read_workbooks(
        folder, folder.files(spark, "xlsx"), str(tmp_path / "unreadable")
    )


def test_cells_are_typed_by_header(spark, tmp_path):
    content = make_workbook(
        ("volume", "note", "Staff_group", "date"),
        (1.5, None, " Parts & Repair ", 45658.75),
        ("12", None, 7, "2025-01-02"),
        (),
        ("n/a", None, " ", "45658"),
        (None, "only a note"),
        ("5%", None, "NA", "2025-02-30"),
    )
    assert_rows_equal(
        read(spark, tmp_path, {"_a.xlsx": content}).drop("source_file"),
        [
            (2, FIRST, "Parts & Repair", 1.5),
            (3, SECOND, "7", 12.0),
            (5, None, None, None),
            (6, None, None, None),
            (7, None, "NA", None),
        ],
    )


def test_reads_shared_strings_rich_text_formulas_and_cells_without_references(
    spark, tmp_path
):
    shared_strings = "<si><t>Staff_group</t></si><si><t>volume</t></si>"
    shared_strings += "<si><r><t>Ca</t></r><r><t>re</t></r><rPh><t>x</t></rPh></si>"
    rows_xml = (
        '<row><c t="s"><v>0</v></c><c r="AA1" t="s"><v>1</v></c></row>'
        '<row><c t="s"><v>2</v></c><c r="Z2" s="1"/><c><f>1+2</f><v>3</v></c></row>'
        '<row r="9"><c t="str"><f>A2</f><v>Care</v></c><c r="AA9" t="e"><v>#DIV/0!</v></c></row>'
    )
    assert_rows_equal(
        read(
            spark,
            tmp_path,
            {"a.xlsx": make_workbook_from_xml(rows_xml, shared_strings)},
        ),
        [("a.xlsx", 2, None, "Care", 3.0), ("a.xlsx", 9, None, "Care", None)],
    )


def test_corrupt_files_are_skipped_and_reported(spark, tmp_path):
    workbook = make_workbook(HEADER, (45658, "Care", 1))
    # Simulate a lock file, an empty upload, a truncated upload, and malformed XML after a valid row.
    corrupt_files = {
        "~$lock.xlsx": b"someone",
        "empty.xlsx": b"",
        "cut.xlsx": workbook[:300],
        "broken.xlsx": make_workbook_from_xml(
            make_rows_xml([HEADER, (45658, "Care", 2)]) + "<row"
        ),
    }
    valid_files = {
        "good.xlsx": workbook,
        "header.xlsx": make_workbook(HEADER),
        "blank.xlsx": make_workbook(),
    }
    df = read(spark, tmp_path, valid_files | corrupt_files)
    assert_rows_equal(df, [("good.xlsx", 2, FIRST, "Care", 1.0)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "unreadable")).select("source_file"),
        [(name,) for name in corrupt_files],
    )


def test_single_byte_corruption_does_not_fail_job_or_change_values(spark, tmp_path):
    workbook = make_workbook(HEADER, (45658, "Care", 1))
    # Simulate corruption by overwriting each byte in turn with the ID of a different compression method.
    files = {
        f"{offset}.xlsx": workbook[:offset]
        + bytes([zipfile.ZIP_BZIP2])
        + workbook[offset + 1 :]
        for offset in range(len(workbook))
    }
    df = read(spark, tmp_path, files)
    assert_rows_equal(df.drop("source_file").distinct(), [(2, FIRST, "Care", 1.0)])
    assert df.count() + spark.read.parquet(str(tmp_path / "unreadable")).count() == len(
        files
    )


def test_workbooks_with_different_headers_are_unioned_by_name(spark, tmp_path):
    files = {
        "a.xlsx": make_workbook(("x", "y"), (1, "b")),
        "b.xlsx": make_workbook(("x", None, "z"), (3, 4, "c")),
        "c.xlsx": b"",
    }
    df = read_folder(spark, drop(spark, tmp_path / "drop", files).path, "xlsx")
    assert df.columns == ["source_file", "x", "y", "z"]
    assert_rows_equal(df, [("a.xlsx", "1", "b", None), ("b.xlsx", "3", None, "c")])


def test_read_volumes_reads_single_workbook_and_raises_if_unreadable(spark, tmp_path):
    folder = drop(
        spark,
        tmp_path / "drop",
        {"a.xlsx": make_workbook(HEADER, (45658, "Care", 1)), "b.xlsx": b""},
    )
    assert_rows_equal(
        read_volumes(spark, f"{folder.path}/a.xlsx"), [("Care", FIRST, 1.0)]
    )
    with pytest.raises(ValueError, match="no readable workbook"):
        read_volumes(spark, f"{folder.path}/b.xlsx")


def test_upsert_keeps_latest_workbook_regardless_of_merge_order(spark, tmp_path):
    files = {
        "a.xlsx": make_workbook(HEADER, (45658, "Care", 99)),
        "b.xlsx": make_workbook(
            HEADER,
            (45658, "Care", 4),
            (45658, "Care", 6),
            (45660, "Care", 3),
            (45659, "Care", None),
        ),
        "older.xlsx": make_workbook(HEADER, (45658, "Care", 99), (45660, "Care", 99)),
    }
    folder = drop(spark, tmp_path / "drop", files)
    table = VolumeTable(spark, str(tmp_path / "table"))
    table.load_base(make_volumes_df([("Care", FIRST, 10), ("Care", SECOND, None)]))
    for batch_id, names, hour in [
        ("new", ["a.xlsx", "b.xlsx"], 9),
        ("old", ["older.xlsx"], 8),
        ("again", ["b.xlsx"], 9),
    ]:
        file_rows = [(name, 1, datetime(2025, 1, 4, hour)) for name in names]
        files_df = make_df(
            "source_file string, size bigint, modified_at timestamp_ntz", file_rows
        )
        table.merge_workbooks(batch_id, folder, files_df)
        assert_rows_equal(
            table.read().drop("staff_group"),
            [
                (FIRST, 10.0, "updated", "b.xlsx"),
                (SECOND, None, "kept", None),
                (THIRD, 3.0, "inserted", "b.xlsx"),
            ],
        )
    assert_rows_equal(
        spark.read.parquet(table.quarantine).select("batch", "sheet_row"),
        [("new", 5), ("again", 5)],
    )


def parse_sheet_with_regex(content):
    """Yield a sample workbook's rows, using regular expressions instead of an XML parser."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = defaultdict(
        str, {name: archive.read(name).decode() for name in archive.namelist()}
    )
    rel_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_xml = parts[
        "xl/"
        + re.search(
            rf'Id="{rel_id}"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
        )[1]
    ]
    shared_strings = re.findall(r"<t[^>]*>(.*?)</t>", parts["xl/sharedStrings.xml"])
    rows = defaultdict(dict)
    for column, row_number, attrs, text in re.findall(
        r'<c r="([A-Z])(\d+)"([^>]*)>(?:<[^>]+>)+?([^<]+)', sheet_xml
    ):
        value = shared_strings[int(text)] if 't="s"' in attrs else text
        rows[int(row_number)][column] = (
            html.unescape(value).strip(" ") if "t=" in attrs else float(value)
        )
    header = rows.pop(1)
    for row_number, cells in rows.items():
        call_date, group, volume = (
            {header[column]: value for column, value in cells.items()}.get(name)
            for name in HEADER
        )
        if isinstance(call_date, float):
            call_date = date(1899, 12, 30) + timedelta(int(call_date))
        elif call_date is not None:
            call_date = next(
                (
                    candidate
                    for candidate in days("2024-01-01", "2025-12-31")
                    if str(candidate) == call_date
                ),
                None,
            )
        if isinstance(volume, str):
            volume = float(volume) if re.fullmatch(r"-?\d+(\.\d+)?", volume) else None
        yield row_number, call_date, group, volume


@pytest.fixture(scope="module")
def sample_rows():
    """Return (file, row number, date, group, volume) tuples from the sample workbooks, oldest file first."""
    files_sql = r"""
        SELECT file_path, file_bytes FROM workbook_files
        WHERE regexp_full_match(file_path, '[^./][^/]*\.xlsx') ORDER BY modified_at, file_path"""
    files = collect_rows(run_sql(data_dir("sf0.01"), files_sql))
    return [
        (name, *row)
        for name, content in files
        for row in parse_sheet_with_regex(content)
    ]


def test_sample_folder_matches_reference_parser(spark, sample_rows):
    assert len(sample_rows) > 1000
    assert_rows_equal(folders.scan_xlsx_folder(spark, data_dir("sf0.01")), sample_rows)
    text_df = folders.rename_lowercase(spark, data_dir("sf0.01"))
    assert text_df.columns == ["source_file", "call_date", "staff_group", "volume"]
    assert_rows_equal(
        text_df.select("source_file", "staff_group"),
        [(row[0], row[3]) for row in sample_rows],
    )


def test_sample_merge_matches_sequential_upserts(spark, sample_rows):
    totals_sql = (
        "SELECT staff_group, call_date, sum(volume) FROM voice_daily GROUP BY ALL"
    )
    base = {
        (group, call_date): volume
        for group, call_date, volume in collect_rows(
            run_sql(data_dir("sf0.01"), totals_sql)
        )
    }
    merged = {
        key: (volume, "kept", None) for key, volume in base.items() if None not in key
    }
    for name, _, call_date, group, volume in sample_rows:
        if None not in (call_date, group, volume):
            running_total, _, source_file = merged.get(
                (group, call_date), (0, None, None)
            )
            outcome = "updated" if (group, call_date) in base else "inserted"
            merged[group, call_date] = (
                volume + (running_total if source_file == name else 0),
                outcome,
                name,
            )
    assert_rows_equal(
        folders.voice_workbook_merge(spark, data_dir("sf0.01")),
        [key + row for key, row in merged.items()],
    )
