"""Split large CSV files at record boundaries so that tasks can read them in parallel.

A newline inside a quoted field does not end a record, and a task that starts mid-file cannot tell
whether it is inside quotes. Each block is therefore scanned under both assumptions, and a window over
the file's blocks then resolves the actual quote state.
"""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    last,
    lead,
    length,
    lit,
    sha2,
    when,
)

from clubflow.sinks.exports import export_files
from clubflow.sources.csv_files import CsvFormat
from clubflow.sources.files import open_file, read_bytes
from clubflow.storage import materialized, passing_folder, get_shared_dir
from clubflow.tasks import map_partitions

BLOCK_BYTES = 32 * 1024**2

_BLOCK_SCHEMA = """
    file_path string, uri string, n_bytes bigint, offset bigint, header_end bigint,
    cut_if_outside bigint, ends_inside_if_outside int, cut_if_inside bigint, ends_inside_if_inside int
"""


def split_large_files(
    files: DataFrame, csv_format: CsvFormat, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return a file listing in which each file larger than `block_bytes` is expanded to one row per split.

    A split's `byte_ranges` form a standalone CSV file: the header followed by complete records. Files
    are not split if line boundaries cannot be detected from the raw bytes, as with UTF-16.
    """
    if not _is_splittable(csv_format):
        return files.select("file_path", "uri")
    is_large = col("n_bytes") > block_bytes
    n_blocks = (
        files.filter(is_large).agg(F.sum(ceil(col("n_bytes") / block_bytes))).first()[0]
    )
    if not n_blocks:
        return files.select("file_path", "uri")

    def scan_partition(blocks: Iterator[dict]) -> Iterator[tuple]:
        for block in blocks:
            with open_file(block) as stream:
                yield *block.values(), *_scan_block(
                    stream, block["offset"], block_bytes, csv_format
                )

    offsets_expr = f"explode(sequence(0L, n_bytes - 1, {block_bytes:d})) AS offset"
    blocks_df = files.filter(is_large).selectExpr(
        "file_path", "uri", "n_bytes", offsets_expr
    )
    scanned_df = map_partitions(
        blocks_df.repartition(n_blocks), scan_partition, _BLOCK_SCHEMA
    )
    small_files_df = files.filter(~is_large).select("file_path", "uri")
    return (
        _compute_byte_ranges(scanned_df)
        .repartition(n_blocks)
        .unionByName(small_files_df, allowMissingColumns=True)
    )


@contextmanager
def split_large_contents(
    files: DataFrame, csv_format: CsvFormat, block_bytes: int = BLOCK_BYTES
) -> Iterator[DataFrame]:
    """Apply `split_large_files` to a table of `file_path` and `content`, yielding the same columns.

    Large contents are staged in the shared directory until the context exits, so multiple tasks can read each.
    """
    files = files.select("file_path", "content")
    n_bytes = coalesce(length("content"), lit(0))
    large_files_df = files.filter(n_bytes > block_bytes)
    if large_files_df.isEmpty():
        yield files
        return
    content_hash = sha2("content", 256)
    with passing_folder(
        f"{get_shared_dir(files.sparkSession)}/clubflow"
    ) as staging_dir:
        export_files(large_files_df.withColumn("file_path", content_hash), staging_dir)
        uri = concat(lit(f"{staging_dir}/"), content_hash).alias("uri")
        with materialized(
            large_files_df.select(
                "file_path", uri, n_bytes.cast("bigint").alias("n_bytes")
            )
        ) as listing_df:
            splits_df = read_bytes(
                split_large_files(listing_df, csv_format, block_bytes)
            )
            yield files.filter(n_bytes <= block_bytes).unionByName(splits_df)


def _is_splittable(csv_format: CsvFormat) -> bool:
    is_ascii_compatible = b"a\n".decode(csv_format.encoding, "replace") == "a\n"
    return is_ascii_compatible and not any(
        "\n" in old + new for old, new in csv_format.replacements
    )


def _scan_block(
    stream: BinaryIO, offset: int, size: int, csv_format: CsvFormat
) -> tuple:
    """Scan the lines that start within a block.

    Returns the header's end offset, followed by two values for each initial state (outside quotes, then
    inside): the offset of the first record, if any, and whether the last line ends inside quotes.
    """
    reader = io.BufferedReader(stream)
    header_end = _skip_header(reader, csv_format)
    if offset > header_end:
        reader.seek(offset - 1)
        reader.readline()
    start = reader.tell()
    content = (
        reader.read(offset + size - 1 - start) + reader.readline()
        if start < offset + size
        else b""
    )
    text = _decode_and_repair(content, csv_format)
    text_in_quotes = csv_format.quote + text
    n_lines = _count_first_record_lines(text_in_quotes, csv_format)
    split_offset = n_lines and start + len(content) - len(
        content.split(b"\n", n_lines)[-1]
    )
    return (
        header_end,
        start,
        _ends_inside_quotes(text, csv_format),
        split_offset,
        _ends_inside_quotes(text_in_quotes, csv_format),
    )


def _skip_header(reader: BinaryIO, csv_format: CsvFormat) -> int:
    for _ in range(csv_format.skip_lines):
        reader.readline()
    header = ""
    for line in reader:
        header += _decode_and_repair(line, csv_format)
        if header.strip("\r\n") and not _ends_inside_quotes(header, csv_format):
            break
    return reader.tell()


def _decode_and_repair(content: bytes, csv_format: CsvFormat) -> str:
    text = content.decode(csv_format.encoding, "replace")
    for old, new in csv_format.replacements:
        text = text.replace(old, new)
    return text


def _quoted_field_pattern(csv_format: CsvFormat) -> str:
    """Build a regex for the quoted prefix of a field. Its group captures the closing quote, if present."""
    quote = re.escape(csv_format.quote)
    delimiter = re.escape(csv_format.delimiter)
    return f"{quote}(?<![^{delimiter}\n]{quote})(?:[^{quote}]++|{quote}{quote})*+({quote}?)"


def _ends_inside_quotes(text: str, csv_format: CsvFormat) -> int:
    return int(re.findall(_quoted_field_pattern(csv_format), text)[-1:] == [""])


def _count_first_record_lines(text: str, csv_format: CsvFormat) -> int | None:
    for match in re.finditer(f"{_quoted_field_pattern(csv_format)}|\n", text):
        if match[0] == "\n":
            return text.count("\n", 0, match.end())
    return None


def _compute_byte_ranges(scanned_df: DataFrame) -> DataFrame:
    """Compute each split's byte ranges by propagating quote state through a file's per-block scan results.

    A block whose two outcomes agree determines the state on its own. Any other block either preserves or
    flips the incoming state, so only the flips since the last determining block matter.
    """
    file_window = Window.partitionBy("uri").orderBy("offset")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    end_if_outside = col("ends_inside_if_outside")
    end_if_inside = col("ends_inside_if_inside")
    base_state = last(
        when(end_if_outside == end_if_inside, end_if_outside + col("reversals")),
        ignorenulls=True,
    ).over(preceding_window)
    starts_inside = (coalesce(base_state, lit(0)) + col("reversals")) % 2 == 1
    return (
        scanned_df.withColumn(
            "reversals", count_if(end_if_outside > end_if_inside).over(preceding_window)
        )
        .withColumn(
            "cut",
            when(starts_inside, col("cut_if_inside")).otherwise(col("cut_if_outside")),
        )
        .filter("cut IS NOT NULL")
        .withColumn("next_cut", coalesce(lead("cut").over(file_window), "n_bytes"))
        .selectExpr(
            "file_path",
            "uri",
            "array(array(0, header_end), array(cut, next_cut)) AS byte_ranges",
        )
    )
