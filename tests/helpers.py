"""Helpers for building small test inputs and comparing results."""

import io
import math
import tracemalloc
from contextlib import contextmanager
from xml.sax.saxutils import escape
from zipfile import ZipFile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwright.schemas import TABLE_SCHEMAS


def write_tables(folder, **tables):
    """Write lists of dicts as Parquet input tables; missing fields are null."""
    for name, records in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_records(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df):
    """Collect the rows as sorted tuples, with nulls last."""
    return sorted(
        (tuple(row) for row in df.collect()),
        key=lambda row: [(v is None, v) for v in row],
    )


def run_sql(data_dir, sql, **extra_tables):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table().to_pylist()


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row):
    values = [row[name] for name in sorted(row)]
    non_floats = [value for value in values if not isinstance(value, float)]
    return repr(non_floats), repr(
        [round(value, 6) for value in values if isinstance(value, float)]
    )


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts contain the same rows in any order, within floating-point tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert left.keys() == right.keys() and all(
            _values_match(left[name], right[name]) for name in left
        ), (left, right)


def make_failing_df(df):
    """Return a DataFrame with the same columns that raises when any row is evaluated."""
    first_field = df.schema[0]
    return df.withColumn(
        first_field.name,
        F.raise_error("stopped by the test").cast(first_field.dataType),
    )


@contextmanager
def settings(spark, changes):
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in changes:
            spark.conf.unset(name)


@contextmanager
def allocating_under(megabytes):
    """Assert that peak memory allocated by Python and NumPy inside the block stays below `megabytes`."""
    tracemalloc.start()
    try:
        yield
        assert tracemalloc.get_traced_memory()[1] < megabytes * 2**20
    finally:
        tracemalloc.stop()


def result_item_html(
    title,
    facts=("2020", "1h 30min", "R"),
    genres=("Drama",),
    rating="7.5",
    plot="A plot",
    **overrides,
):
    """Return the HTML for one search result, including its details dialog."""

    def render_items(values, link=False):
        return "".join(
            f'<li class="ipc-inline-list__item">{f"<a>{v}</a>" if link else v}</li>'
            for v in values
        )

    return f"""<li class="ipc-metadata-list-summary-item"><h3 class="ipc-title__text">1. {title}</h3>
        <span class="ipc-rating-star--rating">0.1</span>
        <span class="ipc-rating-star--voteCount">&nbsp;<!-- -->{overrides.get("votes", "10")}</span>
        <div role="dialog"><h3 class="ipc-title__text prompt-title-text">{title}</h3>
        <ul data-testid="btp_ml">{render_items(facts)}</ul><ul data-testid="btp_gl">{render_items(genres)}<li>more</li></ul>
        <span class="ipc-rating-star--rating">{rating}</span><div class="sc-65f72df1-2 geapts">{plot}</div>
        <div class="sc-1582ce06-3 iWfkOS"><div><ul>{render_items(overrides.get("directors", ["Dee"]), True)}</ul></div>
        <div><ul>{render_items(overrides.get("stars", ["Sam"]), True)}</ul></div></div></div></li>"""


def build_xlsx(sheet_rows, shared_strings=""):
    """Build an .xlsx file whose first sheet has the given <row> XML and is stored as sheet2.xml."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    notes_rows = sheet_xml([["Title"], ["A note"]])
    parts = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{relationships_ns}"><sheets>'
        '<sheet name="Films" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="urn:package">'
        f'<Relationship Id="a" Type="{relationships_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{relationships_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{relationships_ns}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData>{notes_rows}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_rows}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def sheet_xml(rows):
    """Render lists of values as <row> XML without cell references; None becomes an empty cell."""

    def render_cell(value):
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in rows)
