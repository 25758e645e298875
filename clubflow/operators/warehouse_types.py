"""Type mapping between Spark and the SQL warehouse, and column width checks."""

import re
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct, to_json

from clubflow.functions.names import column, quoted

# Maps Spark types to warehouse types. Strings and unlisted types are stored as text.
WAREHOUSE_TYPES = {
    "bigint": "INT8",
    "int": "INT",
    "smallint": "INT",
    "tinyint": "INT",
    "double": "FLOAT8",
    "float": "FLOAT8",
    "boolean": "BOOL",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "timestamp": "TIMESTAMPTZ",
}
TEXT_TYPE = "VARCHAR(256)"
WIDE_TEXT_TYPE = "VARCHAR(MAX)"
WIDE_TEXT_BYTES = 65_535


def infer_warehouse_types(
    df: DataFrame,
    wide: Collection[str] = (),
    overrides: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Infer each column's warehouse type, using VARCHAR(MAX) for `wide` and applying `overrides`."""
    explicit_types = {**dict.fromkeys(wide, WIDE_TEXT_TYPE), **(overrides or {})}
    if unknown_cols := sorted(set(explicit_types) - set(df.columns)):
        raise ValueError(
            f"types given for columns that the table lacks: {unknown_cols}"
        )
    inferred_types = {
        name: (
            dtype.upper()
            if dtype.startswith("decimal")
            else WAREHOUSE_TYPES.get(dtype, TEXT_TYPE)
        )
        for name, dtype in df.dtypes
    }
    return {**inferred_types, **explicit_types}


def get_byte_limit(warehouse_type: str) -> int | None:
    """Return the maximum byte length of a text type, or None for other types."""
    match = re.fullmatch(r"(?:VAR)?CHAR\((\d+|MAX)\)", warehouse_type.upper())
    if not match:
        return None
    return WIDE_TEXT_BYTES if match[1] == "MAX" else int(match[1])


def conform_types(df: DataFrame, warehouse_types: Mapping[str, str]) -> DataFrame:
    """Cast each column to the Spark equivalent of its warehouse type."""
    # Iterate in reverse so that each warehouse type maps to its widest Spark type.
    spark_types = {
        warehouse_type: dtype
        for dtype, warehouse_type in reversed(WAREHOUSE_TYPES.items())
    }
    nested_cols = {
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("struct", "array", "map"))
    }
    casts = {}
    for name, warehouse_type in warehouse_types.items():
        value = to_json(column(name)) if name in nested_cols else column(name)
        casts[name] = value.cast(
            "string"
            if get_byte_limit(warehouse_type)
            else spark_types.get(warehouse_type, warehouse_type)
        )
    return df.withColumns(casts)


def build_width_report(df: DataFrame, warehouse_types: Mapping[str, str]) -> DataFrame:
    """Profile each column in one pass: type, null count and, for text, max bytes and oversized count."""
    profiles = []
    for ordinal, (name, dtype) in enumerate(df.dtypes, start=1):
        length_expr = f"octet_length({quoted(name)})"
        byte_limit = get_byte_limit(warehouse_types[name])
        max_bytes_expr = (
            f"coalesce(max({length_expr}), 0)" if dtype == "string" else "NULL"
        )
        too_wide_expr = (
            f"count_if({length_expr} > {byte_limit})"
            if dtype == "string" and byte_limit
            else "NULL"
        )
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                lit(ordinal).alias("ordinal"),
                lit(warehouse_types[name]).alias("warehouse_type"),
                expr(f"count_if({quoted(name)} IS NULL) AS n_null"),
                expr(f"bigint({max_bytes_expr}) AS max_bytes"),
                expr(f"bigint({too_wide_expr}) AS n_too_wide"),
            )
        )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
