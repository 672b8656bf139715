import io
import re
import zipfile
from xml.sax.saxutils import quoteattr

from pyspark.sql.functions import col

from ringplan.functions.dates import serial_to_iso_string
from ringplan.queries import folders
from ringplan.sources.folders import TextFolder, read_folder
from ringplan.sources.typed_folders import TypedFolder
from tests.support import (
    assert_rows_equal,
    data_dir,
    day,
    make_df,
    collect_rows,
    run_sql,
)
from tests.workbook_writer import make_rows_xml, make_workbook_from_xml

# Excel number formats, given as built-in IDs or format codes.
DATE_FORMATS = [14, 17, 22, 31, "dd.mm.yyyy", "MMM", '[$-409]d\\ mmm" at "h:mm;@']
OTHER_FORMATS = [
    0,
    2,
    10,
    21,
    46,
    "General",
    "[h]:mm:ss",
    '0" days"',
    "0\\d",
    "#,##0;[Red]-#,##0",
    "0.0_d",
]


def make_styled_workbook(*cells, settings=""):
    """Build a workbook with a single `when` column from (value, number format) pairs."""
    formats_xml = ""
    styles_xml = ""
    rows_xml = make_rows_xml([("when",)])
    for style_id, (value, number_format) in enumerate(cells):
        if isinstance(number_format, str):
            formats_xml += f'<numFmt numFmtId="{164 + style_id}" formatCode={quoteattr(number_format)}/>'
            number_format = 164 + style_id
        styles_xml += f'<xf numFmtId="{number_format}"/>'
        rows_xml += f'<row><c s="{style_id}"><v>{value}</v></c></row>'
    return make_workbook_from_xml(
        rows_xml,
        styles=f"<numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs>",
        settings=settings,
    )


def test_serials_are_rounded_to_the_second():
    cases = [
        (45717.0, "2025-03-01"),
        (45717.75, "2025-03-01T18:00:00"),
        (45717 + 3723 / 86_400, "2025-03-01T01:02:03"),
        (45716.9999999, "2025-03-01"),
        (-0.25, "1899-12-29T18:00:00"),
        *((serial, None) for serial in (None, 3e6, 1e308, float("nan"))),
    ]
    assert_rows_equal(
        make_df("serial double, text string", cases).withColumn(
            "text", serial_to_iso_string(col("serial"))
        ),
        cases,
    )


def test_only_date_formatted_cells_are_converted_to_dates(spark, tmp_path):
    files = {
        "dates.xlsx": make_styled_workbook(
            *((45717, number_format) for number_format in DATE_FORMATS)
        ),
        "others.xlsx": make_styled_workbook(
            *((45717, number_format) for number_format in OTHER_FORMATS)
        ),
        "1904.xlsx": make_styled_workbook(
            (44255, 14), (44255, 0), settings='<workbookPr date1904="1"/>'
        ),
        "too late.xlsx": make_styled_workbook((10**9, 14)),
        # Intentionally malformed styles XML.
        "damaged.xlsx": make_workbook_from_xml(
            make_rows_xml([("when",), (45717,)]), styles="<cellXfs"
        ),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    assert_rows_equal(
        TextFolder(spark, str(tmp_path), "xlsx", iso_dates=True).rows(),
        [
            *[("dates.xlsx", "2025-03-01")] * len(DATE_FORMATS),
            *[("others.xlsx", "45717")] * len(OTHER_FORMATS),
            ("1904.xlsx", "2025-03-01"),
            ("1904.xlsx", "44255"),
            ("too late.xlsx", "1000000000"),
            ("damaged.xlsx", "45717"),
        ],
    )
    assert (
        read_folder(spark, str(tmp_path), "xlsx")
        .filter(col("when").contains("-"))
        .isEmpty()
    )


def test_unformatted_serial_in_date_column_is_type_mismatch(spark, tmp_path):
    (tmp_path / "site.xlsx").write_bytes(
        make_styled_workbook((45717, 14), (45718, 14), (45719, 0))
    )
    typed_folder = TypedFolder(spark, str(tmp_path), "xlsx")
    assert_rows_equal(
        typed_folder.misfits(), [("site.xlsx", "when", "date", "45719", 1)]
    )
    assert_rows_equal(
        typed_folder.rows({"when": "date"}).select("when"),
        [(day("2025-03-01"),), (day("2025-03-02"),), (None,)],
    )


def read_date_serials(content: bytes) -> list[float]:
    """Return the date serials on a sample workbook's first sheet. Style 1 is its only date style."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_xml, rels_xml = (
        archive.read(name).decode()
        for name in ("xl/workbook.xml", "xl/_rels/workbook.xml.rels")
    )
    rel_id = re.search(r'r:id="(\w+)"', workbook_xml)[1]
    sheet_xml = archive.read(
        "xl/" + re.search(rf'Id="{rel_id}"[^>]*Target="(.*?)"', rels_xml)[1]
    )
    return [
        float(serial)
        for serial in re.findall(rb'<c [^>]*s="1"[^>]*><v>([^<]+)', sheet_xml)
    ]


def test_infers_date_or_timestamp_when_all_sample_dates_are_formatted(spark, tmp_path):
    types_df = folders.infer_workbook_schema(spark, data_dir("sf0.01"), str(tmp_path))
    contents = dict(
        collect_rows(
            run_sql(
                data_dir("sf0.01"), "SELECT file_path, file_bytes FROM workbook_files"
            )
        )
    )
    date_columns = collect_rows(
        types_df.filter("column_name = 'date' AND n_values > 0").select(
            "source_file", "n_values", "file_type"
        )
    )
    expected = {
        name: "date" if all(map(float.is_integer, serials)) else "timestamp"
        for name, n_values, _ in date_columns
        if len(serials := read_date_serials(contents[name])) == n_values
    }
    assert (
        expected
        and {name: dtype for name, _, dtype in date_columns if name in expected}
        == expected
    )
    assert spark.read.parquet(str(tmp_path)).filter("date IS NOT NULL").count() == sum(
        row[1] for row in date_columns
    )
