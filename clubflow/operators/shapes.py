"""Record discovery, flattening and schema inference for JSON with an unknown schema."""

import json
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    get,
    lit,
    parse_json,
    schema_of_variant_agg,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import DataType, StructType

from clubflow.functions.json_text import (
    STRING_ARRAY_TYPE,
    parse_members_with_brackets,
    parse_json_lossless,
)
from clubflow.operators.columns import union_by_name
from clubflow.session import session_settings
from clubflow.storage import materialize_with_metrics

# Keep the last value for duplicate keys, consistent with Spark's other JSON functions.
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}
_LEVELS_PER_PASS = 8


def find_records(pages_df: DataFrame, body_col: str = "body") -> DataFrame:
    """Replace a valid JSON document with its `records` array and their `record_path`.

    Uses the root array if there is one, then the first array in document order in the root or a
    direct child object, and otherwise the root object as a single record. The root path is ''.
    """
    json_text = col(body_col)

    def find_arrays(entry: Column) -> Column:
        child_arrays = F.filter(
            parse_members_with_brackets(entry["value"]),
            lambda child: child["bracket"] == "[",
        )
        prefixed_arrays = transform(
            child_arrays,
            lambda child: child.withField(
                "key", concat_ws(".", entry["key"], child["key"])
            ),
        )
        return when(entry["bracket"] == "[", array(entry)).when(
            entry["bracket"] == "{", prefixed_arrays
        )

    first_array = get(
        F.flatten(
            array_compact(
                transform(parse_members_with_brackets(json_text), find_arrays)
            )
        ),
        0,
    )
    is_array = json_text.rlike(r"\A\s*\[")
    array_json = when(is_array, json_text).otherwise(col("_first.value"))
    return (
        pages_df.withColumn("_first", explode(array(when(~is_array, first_array))))
        .withColumns(
            {
                "record_path": coalesce("_first.key", lit("")),
                "records": coalesce(
                    parse_json_lossless(array_json, STRING_ARRAY_TYPE), array(json_text)
                ),
            }
        )
        .drop("_first", body_col)
    )


class _RawNumber(str):
    """A JSON number that preserves its original formatting."""


def _load_json(text: str) -> object:
    return json.loads(text, parse_int=_RawNumber, parse_float=_RawNumber)


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode()


def _to_compact_json(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(k)}:{_to_compact_json(v)}" for k, v in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_compact_json, value)) + "]"
    return (
        value
        if isinstance(value, _RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _flatten_fields(
    record: dict, prefix: str, separator: str, max_depth: int
) -> Iterator[tuple]:
    for key, value in record.items():
        if isinstance(value, dict) and max_depth > 0:
            yield from _flatten_fields(
                value, prefix + key + separator, separator, max_depth - 1
            )
        elif value is None:
            yield _sanitize_surrogates(prefix + key), None
        else:
            text = value if isinstance(value, str) else _to_compact_json(value)
            yield _sanitize_surrogates(prefix + key), _sanitize_surrogates(text)


def flat_records(array_json: Column, separator: str, max_depth: int) -> Column:
    """Flatten each element of a valid JSON array into `field_name` and `field_value` pairs.

    Objects are flattened up to `max_depth`; deeper objects and arrays are kept as compact JSON.
    Non-object elements yield no pairs. This uses a Python UDF because Spark's parser normalizes
    numbers, for example 1.50 to 1.5.
    """

    @arrow_udf("array<array<struct<field_name: string, field_value: string>>>")
    def flatten(json_strings: pa.Array) -> pa.Array:
        pair_type = pa.struct(
            [("field_name", pa.string()), ("field_value", pa.string())]
        )
        pages = [
            [
                (
                    list(_flatten_fields(record, "", separator, max_depth))
                    if isinstance(record, dict)
                    else []
                )
                for record in _load_json(text)
            ]
            for text in json_strings.to_pylist()
        ]
        return pa.array(pages, pa.list_(pa.list_(pair_type)))

    return flatten(array_json)


def infer_schema(records: DataFrame, json_col: str = "record") -> StructType:
    """Infer the merged schema of a column's JSON objects. Conflicting types fall back to string."""
    objects_df = records.filter(col(json_col).rlike(r"\A\s*\{"))
    with session_settings(records.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        merged_schema = objects_df.agg(
            schema_of_variant_agg(try_parse_json(json_col))
        ).first()[0]
    if not merged_schema.startswith("OBJECT"):
        return StructType()
    type_mapping = {"OBJECT": "STRUCT", "VARIANT": "STRING", "VOID": "STRING"}
    # Leave field names unchanged: match quoted names only to skip them, and ignore words before a colon.
    return DataType.fromDDL(
        re.sub(
            r"`[^`]*`|\w++(?!:)",
            lambda match: type_mapping.get(match[0], match[0]),
            merged_schema,
        )
    )


def count_json_leaves(
    documents_df: DataFrame, json_col: str, keys: Sequence[str]
) -> DataFrame:
    """Count the leaves of valid JSON objects and arrays as `n_values` per `keys`, `path` and `kind`.

    Paths are dot-separated object keys, with '[]' for any array element. Each pass expands several
    levels and counts the leaves. Deeper subtrees are materialized for the next pass until none remain.
    """
    spark, count_dfs = documents_df.sparkSession, []
    kind_expr = """CASE left(schema_of_variant(_node), 4)
        WHEN 'STRI' THEN 'string' WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null'
        WHEN 'OBJE' THEN NULL WHEN 'ARRA' THEN NULL ELSE 'number' END AS kind"""
    pending_df = documents_df.select(
        *keys, lit(None).cast("string").alias("path"), col(json_col).alias("rest")
    )
    pending_df = pending_df.withColumn("n_values", lit(1))
    with session_settings(spark, _ALLOW_DUPLICATE_KEYS_CONF):
        while True:
            nodes_df = pending_df.withColumn(
                "_node", explode(array(parse_json("rest")))
            )
            for _ in range(_LEVELS_PER_PASS):
                nodes_df = nodes_df.lateralJoin(
                    spark.tvf.variant_explode_outer(col("_node").outer())
                ).selectExpr(
                    *keys,
                    "n_values",
                    "if(pos IS NULL, path, concat_ws('.', path, nvl(key, '[]'))) AS path",
                    "if(pos IS NULL, _node, value) AS _node",
                    "pos IS NOT NULL AS _is_new",
                )
            subtree_json = expr(
                "if(_is_new AND kind IS NULL, to_json(_node), NULL) AS rest"
            )
            node_counts = nodes_df.selectExpr("*", kind_expr).groupBy(
                *keys, "path", "kind", subtree_json
            )
            node_counts, metrics = materialize_with_metrics(
                node_counts.agg(F.sum("n_values").alias("n_values")), n=count("rest")
            )
            count_dfs.append(node_counts.filter("kind IS NOT NULL").drop("rest"))
            if not metrics["n"]:
                break
            pending_df = node_counts.filter("rest IS NOT NULL")
    if len(count_dfs) == 1:
        return count_dfs[0]
    return (
        union_by_name(count_dfs)
        .groupBy(*keys, "path", "kind")
        .agg(F.sum("n_values").alias("n_values"))
    )
