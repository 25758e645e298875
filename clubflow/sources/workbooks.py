"""Read one sheet from each of many XLSX workbooks. Only stored cell values are read."""

import io
import posixpath
import re
import zlib
from collections.abc import Iterator, Mapping
from lzma import LZMAError
from typing import BinaryIO
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, timestamp_add

from clubflow.functions.names import column, quoted
from clubflow.functions.values import try_parse_as
from clubflow.sources.files import flat_map_files
from clubflow.sources.xml_files import (
    XML_ERRORS,
    iter_elements_at_depth,
    get_local_name,
)

_WORKBOOK_READ_ERRORS = (
    BadZipFile,
    zlib.error,
    LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    *XML_ERRORS,
)


def read_workbook_rows(
    files_df: DataFrame,
    columns: Mapping[str, str],
    sheet: str | None = None,
    skip_rows: int = 0,
) -> DataFrame:
    """Read the non-empty rows below the header, which follows the first `skip_rows` rows.

    Columns are matched by name, and `sheet_row` is the row number within the sheet. If `sheet` is not
    given, the first sheet is read. A workbook that is unreadable or lacks the sheet produces only a
    single row with `problem` set.
    """
    names = list(columns)

    def parse_workbook(stream: BinaryIO) -> list[tuple]:
        # XLSX limits a sheet to about a million rows, so one fits in a task's memory.
        # The bytes are read up front, so any error below means a bad file, not a storage failure.
        content, rows, column_numbers = io.BytesIO(stream.read()), [], {}
        try:
            for row_number, cells in _iter_sheet_rows(ZipFile(content), sheet):
                if row_number == skip_rows + 1:
                    column_numbers = {
                        header: column_number
                        for column_number, header in reversed(cells.items())
                    }
                elif row_number > skip_rows and cells:
                    rows.append(
                        (
                            None,
                            row_number,
                            *[cells.get(column_numbers.get(name)) for name in names],
                        )
                    )
        except _WORKBOOK_READ_ERRORS as error:
            return [(f"{type(error).__name__}: {error}", None, *[None] * len(names))]
        return rows

    columns_ddl = ", ".join(f"{quoted(name)} string" for name in names)
    raw_df = flat_map_files(
        files_df, parse_workbook, f"problem string, sheet_row int, {columns_ddl}"
    )
    return raw_df.withColumns(
        {
            name: _parse_cell(column(name), data_type)
            for name, data_type in columns.items()
        }
    )


def _parse_cell(text: Column, data_type: str) -> Column:
    """Parse cell text as `data_type`. Excel stores dates and timestamps as days since 1899-12-30."""
    if data_type in ("date", "timestamp_ntz"):
        days = text.try_cast("decimal(20,13)")
        epoch = expr("TIMESTAMP_NTZ '1899-12-30 00:00:00'")
        timestamp = timestamp_add(
            "MILLISECOND", F.round(days * 86_400_000).cast("bigint"), epoch
        )
        return coalesce(timestamp.cast(data_type), try_parse_as(text, data_type))
    return try_parse_as(text, data_type)


def _iter_sheet_rows(
    workbook: ZipFile, sheet: str | None
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each stored row's number and its cell values keyed by column number."""
    sheet_part, strings_part = _find_part_paths(workbook, sheet)
    shared_strings = []
    if strings_part in workbook.namelist():
        shared_strings = [
            _extract_rich_text(item)
            for item in iter_elements_at_depth(workbook.open(strings_part), 1)
        ]
    row_number = 0
    for row in iter_elements_at_depth(workbook.open(sheet_part), 2):
        if get_local_name(row) != "row":
            continue
        row_number = int(row.get("r", row_number + 1))
        column_number = 0
        cells = {}
        for cell in row:
            column_number = _parse_column_number(cell.get("r", "")) or column_number + 1
            value = cell.findtext("{*}v")
            if (inline_string := cell.find("{*}is")) is not None:
                cells[column_number] = _extract_rich_text(inline_string)
            elif value:
                cells[column_number] = (
                    shared_strings[int(value)] if cell.get("t") == "s" else value
                )
        yield row_number, cells


def _find_part_paths(workbook: ZipFile, sheet: str | None) -> tuple[str, str | None]:
    """Return the archive paths of the sheet and the shared strings table."""
    parts_by_id, strings_part = {}, None
    for relationship in ElementTree.fromstring(
        workbook.read("xl/_rels/workbook.xml.rels")
    ):
        part = posixpath.normpath(
            posixpath.join("/xl", relationship.get("Target", ""))
        ).lstrip("/")
        parts_by_id[relationship.get("Id")] = part
        if relationship.get("Type", "").endswith("/sharedStrings"):
            strings_part = part
    for entry in ElementTree.fromstring(workbook.read("xl/workbook.xml")).iterfind(
        ".//{*}sheet"
    ):
        if sheet in (None, entry.get("name")):
            attributes = {key.rpartition("}")[2]: value for key, value in entry.items()}
            return parts_by_id[attributes["id"]], strings_part
    raise LookupError(f"no sheet named {sheet!r}")


def _extract_rich_text(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in [*item.findall("{*}t"), *item.findall("{*}r/{*}t")]
    )


def _parse_column_number(cell_ref: str) -> int:
    """Return the column number of a cell reference: 1 for 'A7', 27 for 'AA7', and 0 if it is empty."""
    column_number = 0
    for letter in re.match("[A-Z]*", cell_ref)[0]:
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number
