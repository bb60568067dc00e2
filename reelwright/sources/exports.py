"""Export cleaned films as .xlsx workbooks. Spark expressions render the row XML; Python only packages each file."""

from __future__ import annotations

import io
import uuid
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.schemas import FILM_FIELDS, TEXT_FIELDS
from reelwright.sources import files
from reelwright.sources.workbooks import FILM_COLUMNS

MAX_CELL_UNITS = 32_767
FILMS_PER_FILE = 4_000

_FIELDS = (*FILM_FIELDS, "minutes_text")
_NUMERIC_FIELDS = ("year", "rating", "votes")
_ILLEGAL_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}

# Package parts that the Office Open XML standard requires for a single-sheet workbook.
_OOXML_SCHEMA_BASE = "http://schemas.openxmlformats.org"
_MAIN = f"{_OOXML_SCHEMA_BASE}/spreadsheetml/2006/main"
_LINKS = f"{_OOXML_SCHEMA_BASE}/officeDocument/2006/relationships"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_SHEET_PATH = "xl/worksheets/sheet1.xml"
_RELATIONSHIP_TEMPLATE = (
    f'<Relationships xmlns="{_OOXML_SCHEMA_BASE}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_LINKS}/{{kind}}" Target="{{target}}"/></Relationships>'
)
_STATIC_PARTS = {
    "[Content_Types].xml": f'<Types xmlns="{_OOXML_SCHEMA_BASE}/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    f'<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE_PREFIX}.sheet.main+xml"/>'
    f'<Override PartName="/{_SHEET_PATH}" ContentType="{_MEDIA_TYPE_PREFIX}.worksheet+xml"/></Types>',
    "_rels/.rels": _RELATIONSHIP_TEMPLATE.format(
        kind="officeDocument", target="xl/workbook.xml"
    ),
    "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}">'
    '<sheets><sheet name="Films" sheetId="1" r:id="rId1"/></sheets></workbook>',
    "xl/_rels/workbook.xml.rels": _RELATIONSHIP_TEMPLATE.format(
        kind="worksheet", target="worksheets/sheet1.xml"
    ),
}


def invalid_cell_values() -> Column:
    """Return an array of (field, reason) structs for the film values that cannot be stored in an .xlsx cell."""

    def validate_field(field: str) -> Column:
        reason = F.when(
            ~F.is_valid_utf8(field) | F.col(field).rlike(_ILLEGAL_XML_CHARS),
            "forbidden character",
        ).when(
            F.octet_length(F.encode(field, "UTF-16BE")) > 2 * MAX_CELL_UNITS, "too long"
        )
        return F.struct(F.lit(field).alias("field"), reason.alias("reason"))

    return F.filter(
        F.array(*map(validate_field, TEXT_FIELDS)),
        lambda result: result["reason"].isNotNull(),
    )


def _cell_xml(value: Column, is_number: bool = False) -> Column:
    if is_number:
        return F.coalesce(
            F.concat(F.lit("<c><v>"), value.cast("string"), F.lit("</v></c>")),
            F.lit("<c/>"),
        )
    # OOXML treats text like _x0041_ as an escape sequence, so escape its leading underscore to keep it literal.
    text = F.regexp_replace(value, "_(?=x[0-9A-Fa-f]{4}_)", "_x005F_")
    for character, escaped in _XML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escaped))
    string_cell = F.concat(
        F.lit('<c t="inlineStr"><is><t xml:space="preserve">'),
        text,
        F.lit("</t></is></c>"),
    )
    return F.when(value != "", string_cell).otherwise("<c/>")


def _build_xlsx(rows: list[str]) -> bytes:
    header = "".join(
        f'<c t="inlineStr"><is><t>{name}</t></is></c>' for name in FILM_COLUMNS
    )
    body = "".join(
        f'<row r="{row_number}">{cells}</row>'
        for row_number, cells in enumerate([header, *rows], 1)
    )
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as package:
        for name, xml in _STATIC_PARTS.items():
            package.writestr(name, xml)
        package.writestr(
            _SHEET_PATH,
            f'<worksheet xmlns="{_MAIN}"><sheetData>{body}</sheetData></worksheet>',
        )
    return buffer.getvalue()


def write_workbooks(
    films: DataFrame, key_col: str, out_dir: str, films_per_file: int = FILMS_PER_FILE
) -> None:
    """Write cleaned `films` to workbooks of about `films_per_file` rows, hash-partitioned by the unique `key_col`.

    The input must have no `invalid_cell_values`. Executors write to `out_dir` through PyArrow.
    File names and row assignment depend only on the keys, and each file is renamed into place
    once complete, so task retries are idempotent.
    """
    out_uri = files.create_folder(films.sparkSession, out_dir)

    def write_workbook(sheet: pa.Table) -> pa.Table:
        file_system, path = FileSystem.from_uri(out_uri)
        temp_path = f"{path}/.{uuid.uuid4().hex}.pending"
        with file_system.open_output_stream(temp_path) as stream:
            stream.write(_build_xlsx(sheet.sort_by(key_col)["cells"].to_pylist()))
        file_system.move(temp_path, f"{path}/films-{sheet['file'][0].as_py():06d}.xlsx")
        return sheet.select(["file"]).slice(0, 1)

    file_id = F.pmod(F.xxhash64(key_col), F.lit(films.count() // films_per_file + 1))
    cells = F.concat(
        *(_cell_xml(F.col(name), name in _NUMERIC_FIELDS) for name in _FIELDS)
    )
    rows_by_file = films.select(
        key_col, file_id.alias("file"), cells.alias("cells")
    ).groupBy("file")
    rows_by_file.applyInArrow(write_workbook, "file bigint").write.save(
        format="noop", mode="append"
    )
