"""Unpack XLSX bytes into Arrow batches of cells.

This module is pickled by value for the executors, so it must not import anything from this package.
"""

import io
import math
import posixpath
import re
import zlib
from collections import Counter, deque
from collections.abc import Collection, Iterable, Iterator, Mapping
from fnmatch import fnmatchcase
from functools import cache
from itertools import islice
from xml.etree.ElementTree import Element, ParseError, TreeBuilder, XMLParser
from zipfile import ZIP_DEFLATED, ZIP_STORED, BadZipFile, ZipFile

import pyarrow as pa

ROWS_PER_CHUNK = 2_000
BYTES_PER_BATCH = 8 << 20
BYTES_PER_READ = 32 << 10

_CELL_TYPE = pa.struct([("text", pa.string()), ("number", pa.float64())])
_ROWS_TYPE = pa.list_(
    pa.struct([("sheet_row", pa.int32()), ("cells", pa.map_(pa.string(), _CELL_TYPE))])
)
_COLUMN_STATS_TYPE = pa.struct(
    [("header", pa.string()), ("texts", pa.int64()), ("wholes", pa.int64())]
)
_PROFILE_TYPE = pa.map_(
    pa.string(),
    pa.struct([("data_rows", pa.int64()), ("columns", pa.list_(_COLUMN_STATS_TYPE))]),
)

# Each file produces one record with a null sheet name, then one per chunk of sheet rows. Every record includes
# the whole file's profile (null if the file is unreadable), so Spark can validate each record independently.
RECORD_SCHEMA = pa.schema(
    [("profile", _PROFILE_TYPE), ("sheet_name", pa.string()), ("rows", _ROWS_TYPE)]
)

# Exceptions raised by a corrupt or encrypted archive, malformed XML, or a missing part or shared string.
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    OSError,
    RuntimeError,
    LookupError,
    ValueError,
)

# XLSX escapes control characters, e.g. as _x000D_. Surrogates are not valid characters, so they stay escaped.
_ESCAPE_PATTERN = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")

Value = str | float
Row = tuple[int, dict[int, Value]]
Chunk = list[tuple[int, list]]


def unpack_batches(
    batches: Iterable[pa.RecordBatch],
    header_rows: Mapping[str, int],
    rows_of: Collection[str],
    headers: Collection[str] = ("*",),
) -> Iterator[pa.RecordBatch]:
    """Profile the sheets in `header_rows` and yield the rows of those in `rows_of`. For use with `mapInArrow`.

    Rows include only cells whose header matches a glob pattern in `headers`. Records contain the input columns
    plus those of `RECORD_SCHEMA`. Only the first record of each file keeps the raw bytes.
    """
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_index in range(batch.num_rows):
            for record in _records(
                batch.slice(row_index, 1), header_rows, rows_of, headers
            ):
                buffer.append(record)
                buffered_bytes += record.nbytes
                if buffered_bytes >= BYTES_PER_BATCH:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _records(
    file: pa.RecordBatch,
    header_rows: Mapping[str, int],
    rows_of: Collection[str],
    headers: Collection[str],
) -> Iterator[pa.RecordBatch]:
    """Yield a file's records. The first pass validates and profiles the file; the second streams multi-chunk sheets."""
    content, profile, first_chunks = file["file_bytes"][0].as_py() or b"", {}, {}
    try:
        for name, rows in _sheets(content, header_rows):
            profile[name], first_chunks[name] = _profile_sheet(rows, header_rows[name])
    except _CORRUPT_FILE_ERRORS:
        profile, first_chunks = None, {}

    def to_record(name: str | None, chunk: Chunk | None) -> pa.RecordBatch:
        found = [header for header, *_ in profile[name][1]] if chunk else []
        if excluded := {
            header
            for header in found
            if not any(fnmatchcase(header, pattern) for pattern in headers)
        }:
            chunk = [
                (row_number, [cell for cell in cells if cell[0] not in excluded])
                for row_number, cells in chunk
            ]
        sheet_columns = {
            "sheet_name": pa.array([name], pa.string()),
            "rows": pa.array([chunk], _ROWS_TYPE),
        }
        return pa.record_batch(file_columns | sheet_columns)

    file_columns = dict(
        zip(file.schema.names, file.columns, strict=True),
        profile=pa.array([profile], _PROFILE_TYPE),
    )
    yield to_record(None, None)
    file_columns["file_bytes"] = pa.nulls(1, file["file_bytes"].type)
    selected_sheets = [
        name for name, chunk in first_chunks.items() if chunk and name in rows_of
    ]
    yield from (to_record(name, first_chunks[name]) for name in selected_sheets)
    if multi_chunk_sheets := [
        name for name in selected_sheets if profile[name][0] > ROWS_PER_CHUNK
    ]:
        for name, rows in _sheets(content, multi_chunk_sheets):
            yield from (
                to_record(name, chunk)
                for chunk in islice(
                    _iter_row_chunks(rows, header_rows[name], {}), 1, None
                )
            )


def _profile_sheet(rows: Iterable[Row], header_row: int) -> tuple[tuple, Chunk]:
    """Return a sheet's profile (data row count, and text and integer counts per header) and its first chunk."""
    header_columns = {}
    text_counts = Counter()
    integer_counts = Counter()
    row_count = 0
    first_chunk = []
    for chunk in _iter_row_chunks(rows, header_row, header_columns):
        cells = [cell for _, row in chunk for cell in row]
        text_counts.update([header for header, (text, _) in cells if text])
        integer_counts.update(
            [
                header
                for header, (text, number) in cells
                if not text and number.is_integer()
            ]
        )
        row_count = row_count + len(chunk)
        first_chunk = first_chunk or chunk
    return (
        row_count,
        [(name, text_counts[name], integer_counts[name]) for name in header_columns],
    ), first_chunk


def _iter_row_chunks(
    rows: Iterable[Row], header_row: int, header_columns: dict[str, int]
) -> Iterator[Chunk]:
    """Yield chunks of a sheet's data rows, with cells keyed by header.

    Populates `header_columns` in place with the leftmost column number of each header.
    """

    def iter_data_rows() -> Iterator[tuple[int, list]]:
        named_columns = set()
        for row_number, values in rows:
            if row_number == header_row:
                named_columns.update(values)
                for column, value in sorted(values.items()):
                    header_columns.setdefault(
                        value if isinstance(value, str) else f"{value:.15g}", column
                    )
            elif row_number > header_row and not named_columns.isdisjoint(values):
                cells = [
                    (header, (value, None) if isinstance(value, str) else (None, value))
                    for header, column in header_columns.items()
                    if (value := values.get(column)) is not None
                ]
                yield row_number, cells

    data_rows = iter_data_rows()
    while chunk := list(islice(data_rows, ROWS_PER_CHUNK)):
        yield chunk


def _sheets(
    content: bytes, selected_sheets: Collection[str]
) -> Iterator[tuple[str, Iterator[Row]]]:
    """Yield each selected sheet's name and rows. Other parts are only checked to be present and well-formed."""
    with ZipFile(io.BytesIO(content)) as archive:
        if any(
            entry.compress_type not in (ZIP_STORED, ZIP_DEFLATED)
            for entry in archive.infolist()
        ):
            raise BadZipFile("XLSX allows no other compression than deflate")
        workbook_part = dict(_read_relationships(archive, "").values())[
            "officeDocument"
        ]
        relationships = _read_relationships(archive, workbook_part)
        strings_part = dict(relationships.values()).get("sharedStrings")
        strings = (
            [_text(item) for item in _iter_child_elements(archive, strings_part)]
            if strings_part
            else []
        )
        parts = {
            "[Content_Types].xml",
            *(name for name in archive.namelist() if name.endswith(".xml")),
        }
        unread_parts = parts - {workbook_part, strings_part}
        seen_names = set()
        for sheet in _iter_child_elements(archive, workbook_part, "{*}sheets"):
            attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
            _, part = relationships[attributes["id"]]
            if attributes["name"] in seen_names:
                raise ValueError(f"Two sheets are called {attributes['name']}")
            seen_names.add(attributes["name"])
            if attributes["name"] in selected_sheets:
                unread_parts.discard(part)
                yield attributes["name"], _iter_row_values(
                    _iter_child_elements(archive, part, "{*}sheetData"), strings
                )
            else:
                unread_parts.add(part)
        for part in unread_parts:
            deque(_iter_child_elements(archive, part, "{*}sheetData"), maxlen=0)


def _read_relationships(archive: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Return the type and path of each part that `part` references, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    return {
        relationship.attrib["Id"]: (
            posixpath.basename(relationship.attrib["Type"]),
            posixpath.normpath(
                posixpath.join(folder, relationship.attrib["Target"])
            ).lstrip("/"),
        )
        for relationship in _iter_child_elements(
            archive, posixpath.join(folder, "_rels", f"{name}.rels")
        )
    }


def _iter_child_elements(
    archive: ZipFile, part: str, path: str = "."
) -> Iterator[Element]:
    """Stream the children of the element at `path`, avoiding the per-tag Python overhead of `iterparse`."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    with archive.open(part) as stream:
        while block := stream.read(BYTES_PER_READ):
            parser.feed(block)
            for parent in document.findall(f"*/{path}"):
                # The last child may not be fully parsed yet.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"*/{path}/*")


def _iter_row_values(rows: Iterable[Element], strings: list[str]) -> Iterator[Row]:
    """Yield each row's number and its non-blank values, keyed by column.

    A row or cell without an address takes the position after the previous one.
    """
    row_number = 0
    get_column_number = cache(_column_number)
    for row in rows:
        previous_row_number = row_number
        row_number = int(row.get("r") or row_number + 1)
        if not previous_row_number < row_number < 2**31:
            raise ValueError(
                f"Row {row_number} cannot follow row {previous_row_number}"
            )
        column = 0
        values = {}
        value_tag = row.tag.removesuffix("row") + "v"
        for cell in row:
            address = cell.get("r")
            cell_type = cell.get("t", "n")
            raw_value = cell.findtext(value_tag)
            column = (
                get_column_number(address.rstrip("0123456789"))
                if address
                else column + 1
            )
            if cell_type == "inlineStr":
                value = "".join(map(_text, cell))
            elif not raw_value or cell_type == "e":
                continue
            elif cell_type == "s":
                if (index := int(raw_value)) < 0:
                    raise IndexError(f"There is no shared string {index}")
                value = strings[index]
            elif cell_type not in ("n", "b"):
                value = _unescape(raw_value)
            elif not math.isfinite(value := float(raw_value)):
                continue
            if value != "":
                values[column] = value
        yield row_number, values


def _text(item: Element) -> str:
    """Concatenate the text runs of a string item, skipping phonetic guides."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += _unescape(child.text or "")
        elif child.tag.endswith("}r"):
            text += _text(child)
    return text


def _unescape(text: str) -> str:
    return (
        _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
