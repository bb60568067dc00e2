"""Read exported .xlsx catalogues into one typed table, in parallel across files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwright.functions.lists import sorted_distinct, split_list
from reelwright.sources.sheets import read_first_sheet

# The header row of an exported catalogue.
FILM_COLUMNS = (
    "Title",
    "Year",
    "Duration",
    "MPAA",
    "Genres",
    "Rating",
    "Director",
    "Stars",
    "Plot_Summary",
    "Votes",
    "Duration_In_Minutes",
)


def scan_workbooks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the .xlsx files under `input_dir` as (workbook_id, file_name, content). The ID is a hash of the path."""
    files_df = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    return files_df.select(
        F.xxhash64("path").alias("workbook_id"),
        F.col("path").alias("file_name"),
        "content",
    )


def read_sheets(
    workbooks: DataFrame, columns: Sequence[str] = FILM_COLUMNS
) -> DataFrame:
    """Read the non-empty rows of each workbook's first sheet, with a (text, is_number) struct per column.

    An unreadable file produces a single row with `error` set and a null `row_no`.
    """
    cells_ddl = ", ".join(
        f"`{name}`: struct<text: string, is_number: boolean>" for name in columns
    )
    schema = StructType.fromDDL(
        f"workbook_id bigint, file_name string, error string, row_no int, cells struct<{cells_ddl}>"
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for workbook in (row for batch in batches for row in batch.to_pylist()):
            content = workbook.pop("content")
            try:
                rows = [
                    {**workbook, "row_no": row_no, "cells": row}
                    for row_no, row in read_first_sheet(content)
                ]
            except MemoryError:
                raise
            except Exception as error:
                # A corrupt file can raise zip, deflate, XML, lookup or number parsing errors.
                rows = [{**workbook, "error": f"{type(error).__name__}: {error}"}]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return workbooks.select("workbook_id", "file_name", "content").mapInArrow(
        parse_workbooks, schema
    )


def unreadable_files(sheets: DataFrame) -> DataFrame:
    """Return the files that `read_sheets` failed to parse, with their errors."""
    return sheets.where(F.col("error").isNotNull()).select(
        "workbook_id", "file_name", "error"
    )


def summarise_load(workbooks: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the film count, incomplete row count and error for each file, including header-only files.

    A row is incomplete if it lacks a title, genres, plot summary or numeric vote count.
    """
    is_incomplete = F.expr(
        "cells.Title IS NULL OR cells.Genres IS NULL OR cells.Plot_Summary IS NULL OR cells.Votes.is_number IS NOT TRUE"
    )
    combined_df = sheets.unionByName(
        workbooks.select("workbook_id", "file_name"), allowMissingColumns=True
    )
    return combined_df.groupBy("workbook_id", "file_name").agg(
        F.count("row_no").alias("film_count"),
        F.count(F.when(is_incomplete, F.col("row_no"))).alias("incomplete"),
        F.max("error").alias("error"),
    )


def parse_sheet_films(sheets: DataFrame) -> DataFrame:
    """Convert `read_sheets` output to typed film records with genre and star arrays."""

    def cell_text(name: str) -> Column:
        return F.col(f"cells.{name}.text")

    def cell_number(name: str, dtype: str) -> Column:
        # Only fractional values are cast via double; an integer `dtype` truncates them toward zero.
        fractional = F.when(
            cell_text(name).rlike("[.e]"),
            cell_text(name).try_cast("double").try_cast(dtype),
        )
        return F.when(
            F.col(f"cells.{name}.is_number"),
            F.coalesce(cell_text(name).try_cast(dtype), fractional),
        )

    minutes = F.replace(cell_text("Duration_In_Minutes"), F.lit("min"))
    return sheets.where(F.col("error").isNull()).select(
        "workbook_id",
        "row_no",
        cell_text("Title").alias("title"),
        cell_number("Year", "int").alias("year"),
        cell_text("Duration").alias("duration"),
        cell_text("MPAA").alias("mpaa"),
        sorted_distinct(split_list(cell_text("Genres"), any_white_space=True)).alias(
            "genres"
        ),
        cell_number("Rating", "double").alias("rating"),
        cell_text("Director").alias("director"),
        split_list(cell_text("Stars"), any_white_space=True).alias("stars"),
        cell_text("Plot_Summary").alias("plot_summary"),
        cell_number("Votes", "bigint").alias("votes"),
        F.when(minutes.rlike(r"\d"), minutes.try_cast("int")).alias("minutes"),
    )
