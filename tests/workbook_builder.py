"""Build minimal XLSX files for tests."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
CONTENT_TYPES_XML = (
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="xml" ContentType="application/xml"/></Types>'
)


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence] | str], shared_strings: str = ""
) -> bytes:
    """Return an XLSX workbook as bytes. Each sheet is either rows of values (None for a blank cell) or raw row XML."""
    parts = {
        "[Content_Types].xml": CONTENT_TYPES_XML,
        "_rels/.rels": _render_relationships(
            {"book": ("officeDocument", "xl/workbook.xml")}
        ),
        "xl/strings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    relationships = {"strings": ("sharedStrings", "/xl/strings.xml")}
    sheets_xml = ""
    for sheet_id, (name, rows) in enumerate(sheets.items(), start=1):
        rows_xml = rows if isinstance(rows, str) else _render_rows(rows)
        parts[f"xl/sheets/{sheet_id}.xml"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        relationships[f"s{sheet_id}"] = ("worksheet", f"sheets/{sheet_id}.xml")
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="s{sheet_id}"/>'
        )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = _render_relationships(relationships)
    return zip_parts(parts)


def zip_parts(parts: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def build_inbox_rows(*contents: bytes) -> list[dict]:
    """Return one workbook input row per file, with paths numbered in argument order."""
    modified_at = datetime(2025, 1, 6, tzinfo=UTC)
    return [
        {
            "file_path": f"inbox/{file_number}.xlsx",
            "modified_at": modified_at,
            "file_bytes": content,
        }
        for file_number, content in enumerate(contents, start=1)
    ]


def _render_rows(rows: Sequence[Sequence]) -> str:
    return "".join(
        f'<row r="{row_number}">'
        + "".join(
            _render_cell(f"{chr(65 + col_index)}{row_number}", value)
            for col_index, value in enumerate(row)
            if value is not None
        )
        + "</row>"
        for row_number, row in enumerate(rows, start=1)
    )


def _render_cell(cell_ref: str, value: str | float) -> str:
    if isinstance(value, str):
        text = escape(value, {"\r": "&#13;"})
        return f'<c r="{cell_ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
    return f'<c r="{cell_ref}"><v>{value}</v></c>'


def _render_relationships(relationships: Mapping[str, tuple[str, str]]) -> str:
    entries = [
        f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    ]
    return (
        f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(entries)}</Relationships>'
    )
