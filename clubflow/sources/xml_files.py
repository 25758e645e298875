"""Read XML files that contain one element per row."""

from collections import deque
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clubflow.functions.names import quoted
from clubflow.operators.columns import parse_columns
from clubflow.sources.files import flat_map_files

STANDARD_XML_OPTIONS = {
    "rowTag": "row",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}
# Raised for malformed XML and unknown or unsupported encodings. Storage errors must fail the task instead.
XML_ERRORS = (ElementTree.ParseError, LookupError, ValueError)


def read_standard_xml(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read well-formed XML files of `row` elements. A row that does not match the schema fails the job."""
    strict_options = {"ignoreSurroundingSpaces": "false", "mode": "FAILFAST"}
    return (
        spark.read.schema(schema)
        .options(**STANDARD_XML_OPTIONS, **strict_options)
        .format("xml")
        .load(folder)
    )


def parse_xml_records(files_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse each child of a file's root element into a row, regardless of tag names.

    A malformed file produces a single row with `problem` set and none of its records. Each file is
    read twice, first to validate it and then to parse it, so that records need not be buffered in memory.
    """
    names = list(columns)

    def parse_file(stream: BinaryIO) -> Iterator[tuple]:
        try:
            deque(iter_elements_at_depth(stream, 1), maxlen=0)
        except XML_ERRORS as error:
            yield f"not well formed: {error}", *[None] * len(names)
            return
        stream.seek(0)
        for record in iter_elements_at_depth(stream, 1):
            values_by_tag = {
                get_local_name(child): "".join(child.itertext())
                for child in reversed(record)
            }
            yield None, *[
                values_by_tag.get(name, "").strip(" \t\r\n") or None for name in names
            ]

    schema = ", ".join(f"{quoted(name)} string" for name in ["problem", *names])
    return parse_columns(flat_map_files(files_df, parse_file, schema), columns)


def get_local_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def iter_elements_at_depth(
    stream: BinaryIO, depth: int
) -> Iterator[ElementTree.Element]:
    """Yield each element `depth` levels below the root, removing it from the tree when the iterator advances."""
    ancestors = []
    for event, element in ElementTree.iterparse(stream, ("start", "end")):
        if event == "start":
            ancestors.append(element)
            continue
        ancestors.pop()
        if len(ancestors) == depth:
            yield element
            ancestors[-1].remove(element)
