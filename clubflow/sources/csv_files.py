"""Readers for standard CSV files and legacy system exports."""

import csv
import io
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, when
from pyspark.sql.types import StructType

from clubflow.functions.names import column, quoted
from clubflow.functions.values import try_parse_as
from clubflow.sources.files import flat_map_files

# Options that make Spark's CSV reads and writes lossless and compatible with other tools.
STANDARD_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]xxx",
    "timeZone": "UTC",
}

_CHUNK_CHARACTERS = 1024**2
# Masks carriage returns that are field data. Safe because decoding never produces a lone surrogate.
_CARRIAGE_RETURN_PLACEHOLDER = "\ud800"
_NUMBER_TYPES = ("tinyint", "smallint", "int", "bigint", "decimal", "float", "double")


def read_standard_csv(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read UTF-8 CSV files whose header matches the schema. A malformed record fails the job."""
    strict_options = {"multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST"}
    return (
        spark.read.schema(schema)
        .options(**STANDARD_CSV_OPTIONS, **strict_options)
        .csv(folder)
    )


@dataclass(frozen=True)
class CsvFormat:
    """The CSV dialect of a source system.

    replacements: literal (old, new) pairs, applied in order to the full text before parsing.
    skip_lines: number of lines to skip before the header, regardless of content.
    null_words: values to treat as null, in addition to the empty string.
    thousands: thousands separator to strip from numbers.
    crlf: whether CRLF is a line terminator. Any other carriage return is treated as data.
    """

    encoding: str = "utf-8-sig"
    replacements: Sequence[tuple[str, str]] = ()
    skip_lines: int = 0
    delimiter: str = ","
    quote: str = '"'
    null_words: Collection[str] = ()
    thousands: str = ""
    crlf: bool = True


def read_csv_records(
    files: DataFrame,
    columns: Mapping[str, str],
    csv_format: CsvFormat = CsvFormat(),
    others: bool = False,
) -> DataFrame:
    """Parse a table of files into one row per record, matching `columns` by name to each file's header.

    A record with the wrong field count is flagged in `problem` and keeps its `raw_fields`. Missing and
    unparseable values are null. Files are streamed, so their size is not limited by memory. If
    `others` is set, undeclared columns are kept in the `other_fields` map.

    Spark's CSV reader is unsuitable here: it matches columns by position and cannot skip title lines.
    """
    column_names = list(columns)

    def parse_file(stream: BinaryIO) -> Iterator[tuple]:
        records = _iter_records(stream, csv_format)
        header = next(records, None) or []
        # Missing columns use index -1, which selects the empty field appended to each record.
        indices = [
            header.index(name) if name in header else -1 for name in column_names
        ]
        extra_indices = {
            name: index for index, name in enumerate(header) if name not in columns
        }
        null_values = (None,) * (len(column_names) + others)
        for fields in records:
            if fields is None:
                yield "malformed", None, *null_values
            elif len(fields) != len(header):
                yield "field_count", fields, *null_values
            else:
                fields.append("")
                values = [fields[index] for index in indices]
                if others:
                    values.append(
                        [(name, fields[index]) for name, index in extra_indices.items()]
                    )
                yield None, None, *values

    columns_ddl = ", ".join(f"{quoted(name)} string" for name in column_names)
    if others:
        columns_ddl += ", other_fields map<string,string>"
    typed_cols = {}
    for name, data_type in columns.items():
        text = when(~column(name).isin("", *csv_format.null_words), column(name))
        if csv_format.thousands and data_type.startswith(_NUMBER_TYPES):
            text = replace(text, lit(csv_format.thousands))
        typed_cols[name] = try_parse_as(text, data_type)
    parsed_df = flat_map_files(
        files, parse_file, f"problem string, raw_fields array<string>, {columns_ddl}"
    )
    return parsed_df.withColumns(typed_cols)


def _iter_records(
    stream: BinaryIO, csv_format: CsvFormat
) -> Iterator[list[str] | None]:
    """Yield the fields of each record, or None for a malformed record. Empty lines are skipped."""
    text_stream = io.TextIOWrapper(
        stream, csv_format.encoding, errors="replace", newline=""
    )
    chunks = iter(lambda: text_stream.read(_CHUNK_CHARACTERS), "")
    for old, new in csv_format.replacements:
        chunks = replace_across_chunks(chunks, old, new)
    lines = islice(_iter_lines(chunks), csv_format.skip_lines, None)
    csv.field_size_limit(2**31 - 1)
    cr_pattern, has_masked_cr = (
        re.compile(r"\r(?!\n)" if csv_format.crlf else r"\r"),
        False,
    )

    def mask_carriage_returns(line: str) -> str:
        nonlocal has_masked_cr
        line, n_masked = (
            cr_pattern.subn(_CARRIAGE_RETURN_PLACEHOLDER, line)
            if "\r" in line
            else (line, 0)
        )
        has_masked_cr |= n_masked > 0
        return line

    reader = csv.reader(
        map(mask_carriage_returns, lines),
        delimiter=csv_format.delimiter,
        quotechar=csv_format.quote,
    )
    while True:
        try:
            for fields in filter(None, reader):
                yield (
                    [
                        field.replace(_CARRIAGE_RETURN_PLACEHOLDER, "\r")
                        for field in fields
                    ]
                    if has_masked_cr
                    else fields
                )
            return
        except csv.Error:
            yield None


def replace_across_chunks(chunks: Iterator[str], old: str, new: str) -> Iterator[str]:
    """Apply `str.replace` to chunked text, including matches that span chunk boundaries."""
    buffer = ""
    for chunk in chunks:
        *segments, tail = (buffer + chunk).split(old)
        safe_length = max(len(tail) - len(old) + 1, 0)
        yield new.join([*segments, tail[:safe_length]])
        buffer = tail[safe_length:]
    yield buffer


def _iter_lines(chunks: Iterator[str]) -> Iterator[str]:
    partial_line = ""
    for chunk in chunks:
        *complete_lines, partial_line = (partial_line + chunk).split("\n")
        yield from (line + "\n" for line in complete_lines)
    if partial_line:
        yield partial_line
