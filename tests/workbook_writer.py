"""Builds small XLSX files for the tests."""

import io
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def _make_relationships_xml(*relationships: tuple[str, str]) -> str:
    entries = (
        f'<Relationship Id="rId{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships, start=1)
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{"".join(entries)}</Relationships>'


def make_workbook_from_xml(
    rows_xml: str, shared_strings: str = "", styles: str = "", settings: str = ""
) -> bytes:
    """Build a workbook with `rows_xml` on its first sheet (stored as sheet2.xml), followed by an empty draft sheet."""
    sheets_xml = '<sheet name="Daily" sheetId="7" r:id="rId2"/><sheet name="Draft" sheetId="1" r:id="rId1"/>'
    parts = {
        "_rels/.rels": _make_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{settings}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _make_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            *([("styles", "styles.xml")] if styles else []),
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}">{styles}</styleSheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_rows_xml(rows: Sequence[Sequence[str | float | None]]) -> str:
    """Serialize rows to worksheet XML with inline strings and numbers, omitting cells that are None."""

    def make_cell_xml(address: str, value: str | float) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row_number}">'
        + "".join(
            make_cell_xml(f"{column}{row_number}", value)
            for column, value in zip("ABCDEF", row)
            if value is not None
        )
        + "</row>"
        for row_number, row in enumerate(rows, start=1)
    )


def make_workbook(*rows: Sequence[str | float | None]) -> bytes:
    return make_workbook_from_xml(make_rows_xml(rows))
