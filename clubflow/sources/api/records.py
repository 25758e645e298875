"""Infer a schema and flatten the records of feeds that do not declare their fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, get, lit
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from clubflow.operators.columns import sanitize_column_names
from clubflow.operators.nested import explode_records, explode_with_parents
from clubflow.operators.shapes import find_records, infer_schema
from clubflow.sources.api.feed import Feed
from clubflow.sources.api.pulls import envelope_parent_fields


def infer_and_flatten_records(pages: DataFrame, feed: Feed) -> DataFrame:
    """Flatten parsed pages to one row per record, with a column for every field found in any record.

    Each row also includes its pull key, `page_id`, `record_no`, its positions in any nested arrays, and
    the feed's parent fields. Column names are sanitized for storage and numbered to avoid collisions.
    """
    context_cols = [*feed.pull_key, "page_id", "record_no"]
    envelope_cols = {
        _encode_field_name(path): col(f"envelope.`{path}`")
        for path in envelope_parent_fields(feed)
    }
    records = F.slice("records", 1, 1) if feed.first_record_only else col("records")
    pages = pages.withColumns(envelope_cols).select(
        *context_cols[:-1], *envelope_cols, records.alias("records")
    )
    if feed.records is None:
        pages = find_records(
            pages.withColumn("body", get("records", 0)).drop("records")
        )
    json_df = explode_records(pages)
    schema = infer_schema(json_df)
    if not _has_records(schema, feed.below):
        return json_df.select(context_cols).filter(lit(not feed.below))

    root_col = _encode_field_name(feed.records or "record")
    nested_parent_paths = [
        ".".join(
            [
                root_col,
                *map(
                    _encode_field_name, path.removeprefix(f"{feed.records}.").split(".")
                ),
            ]
        )
        for path in feed.parents
        if path not in envelope_parent_fields(feed)
    ]
    typed_df = json_df.withColumn(
        root_col,
        from_json("record", schema).cast(_encode_schema_names(schema, feed.below)),
    )
    path = [root_col, *map(_encode_field_name, feed.below)]
    flat_df = explode_with_parents(
        typed_df.drop("record"),
        path,
        [*context_cols, *envelope_cols, *nested_parent_paths],
        numbered=True,
    )
    # Field names are unlikely to contain NUL, so using it as the separator keeps the keys unique per path.
    path_keys = {
        name: "\0".join(map(_decode_field_name, name.split("_")))
        for name in flat_df.columns
        if name not in context_cols
    }
    output_names = sanitize_column_names(path_keys.values(), taken=context_cols)
    return flat_df.select(
        *context_cols,
        *(col(name).alias(output_names[key]) for name, key in path_keys.items()),
    )


def _encode_field_name(name: str) -> str:
    """Hex-encode a field name so that it has no separators and is safe under case-insensitive resolution."""
    return f"x{name.encode().hex()}"


def _decode_field_name(name: str) -> str:
    return bytes.fromhex(name[1:]).decode() if name.startswith("x") else name


def _encode_schema_names(data_type: DataType, path: Sequence[str] | None) -> DataType:
    """Recursively encode field names. Arrays outside `path` are not exploded, so they keep their inner names."""
    if isinstance(data_type, ArrayType) and path is not None:
        return ArrayType(_encode_schema_names(data_type.elementType, path))
    if not isinstance(data_type, StructType):
        return data_type
    child_paths = {path[0]: path[1:]} if path else {}
    return StructType(
        [
            StructField(
                _encode_field_name(field.name),
                _encode_schema_names(field.dataType, child_paths.get(field.name)),
            )
            for field in data_type
        ]
    )


def _has_records(data_type: DataType, path: Sequence[str]) -> bool:
    data_type = data_type.elementType if isinstance(data_type, ArrayType) else data_type
    if not isinstance(data_type, StructType):
        return False
    return (
        path[0] in data_type.names
        and _has_records(data_type[path[0]].dataType, path[1:])
        if path
        else len(data_type) > 0
    )
