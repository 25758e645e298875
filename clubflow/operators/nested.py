"""Operators for flattening and exploding nested records."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    map_keys,
    posexplode,
    reverse,
    struct,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from clubflow.functions.json_text import (
    STRING_TYPE,
    STRING_ARRAY_TYPE,
    lookup_first_value,
    parse_json_lossless,
    build_schema_from_paths,
)
from clubflow.functions.names import column, quoted
from clubflow.operators.columns import (
    parse_columns,
    require_distinct_names,
    sanitize_column_names,
)


def _leaf_paths(schema: StructType, max_depth: int | None) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType) and max_depth != 0:
            child_paths = _leaf_paths(
                field.dataType, None if max_depth is None else max_depth - 1
            )
            yield from ((field.name, *path) for path in child_paths)
        else:
            yield (field.name,)


def flatten_structs(
    df: DataFrame, separator: str = "_", max_depth: int | None = None
) -> DataFrame:
    """Flatten struct columns up to `max_depth` levels. Arrays are left unchanged.

    Raises on a column name collision rather than dropping one of the columns.
    """
    paths = list(_leaf_paths(df.schema, max_depth))
    require_distinct_names(separator.join(path) for path in paths)
    return df.selectExpr(
        *(
            f"{'.'.join(map(quoted, path))} AS {quoted(separator.join(path))}"
            for path in paths
        )
    )


def explode_records(
    df: DataFrame, array_col: str = "records", place: str = "record_no"
) -> DataFrame:
    """Explode an array into `record`, with its 1-based index in `place`. Empty arrays yield no rows."""
    other_cols = [quoted(name) for name in df.columns if name != array_col]
    # With a non-outer explode, Spark adds a size filter that evaluates the array two more times.
    return (
        df.selectExpr(
            *other_cols, f"posexplode_outer({quoted(array_col)}) AS (_before, record)"
        )
        .filter("_before IS NOT NULL")
        .selectExpr(*other_cols, f"_before + 1 AS {quoted(place)}", "record")
    )


def parse_json_records(df: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Parse the JSON string in `record` and replace it with typed columns.

    `field_types` maps each dotted path to a type; 'cost.amount' becomes the column
    `cost_amount`. Values that are missing or cannot be parsed as their type become null.
    """
    leaf_types = {
        path: STRING_ARRAY_TYPE if dtype.startswith("array") else STRING_TYPE
        for path, dtype in field_types.items()
    }
    other_cols = [quoted(name) for name in df.columns if name != "record"]
    # Use a generator to parse only once. A plain projection would be inlined into downstream filters.
    parsed = inline(
        array(parse_json_lossless(col("record"), build_schema_from_paths(leaf_types)))
    )
    column_types = {
        path.replace(".", "_"): dtype for path, dtype in field_types.items()
    }
    return parse_columns(flatten_structs(df.select(*other_cols, parsed)), column_types)


def explode_with_parents(
    df: DataFrame,
    record_path: Sequence[str],
    parent_fields: Sequence[str] = (),
    separator: str = "_",
    numbered: bool = False,
) -> DataFrame:
    """Return one flattened row per record at `record_path`, whose segments are arrays or structs.

    `parent_fields` are dotted paths of ancestor fields to copy onto each record: 'mediums.medium'
    becomes the column `mediums_medium`. Missing fields are null. If `numbered` is set, each array
    on the path adds a 1-based index column such as `mediums_no`.
    """
    pending_parents = {parent: parent.split(".") for parent in parent_fields}
    current_df = df.select(struct("*").alias("_node"))
    index_cols = []
    for depth, segment in enumerate(record_path):
        for parent, segments in list(pending_parents.items()):
            if segments[depth] != segment or depth == len(record_path) - 1:
                value = _field_or_null(
                    current_df, ["_node", *pending_parents.pop(parent)[depth:]]
                )
                current_df = current_df.withColumn(
                    f"_parent_{parent_fields.index(parent)}", value
                )
        child = col("_node")[segment]
        if isinstance(current_df.schema["_node"].dataType[segment].dataType, ArrayType):
            elements = posexplode(child).alias(f"_before_{depth}", "_node")
            current_df = current_df.select(*current_df.drop("_node").columns, elements)
            index_cols.append(
                (col(f"_before_{depth}") + 1).alias(f"{segment}{separator}no")
            )
        else:
            current_df = current_df.withColumn("_node", child).filter(
                col("_node").isNotNull()
            )
    parent_cols = [
        col(f"_parent_{index}").alias(parent.replace(".", separator))
        for index, parent in enumerate(parent_fields)
    ]
    return flatten_structs(
        current_df.select(*(index_cols if numbered else []), "_node.*", *parent_cols),
        separator,
    )


def _field_or_null(df: DataFrame, path: Sequence[str]) -> Column:
    dtype = df.schema
    for segment in path:
        if not isinstance(dtype, StructType) or segment not in dtype.names:
            return lit(None).cast("string")
        dtype = dtype[segment].dataType
    return col(".".join(map(quoted, path)))


def map_to_columns(
    df: DataFrame,
    map_col: str,
    suffix: str = "",
    required: Iterable[str] = (),
    discover: bool = True,
) -> tuple[DataFrame, dict[str, str]]:
    """Expand a map into one column per key. Return the DataFrame and the column name for each key.

    Always includes the `required` keys. If `discover` is set, also includes every key in the data.
    """
    keys_df = df.select(explode(map_keys(map_col)).alias("key")).distinct()
    discovered_keys = [row.key for row in keys_df.collect()] if discover else []
    column_names = sanitize_column_names(
        [*required, *discovered_keys], suffix, df.columns
    )
    value_cols = [
        column(map_col)[key].alias(name) for key, name in column_names.items()
    ]
    return df.select("*", *value_cols).drop(map_col), column_names


def extract_columns_by_header(
    df: DataFrame, headers: Column, values: Column, header_by_column: Mapping[str, str]
) -> DataFrame:
    """Add columns by looking up their headers in the parallel `headers` and `values` arrays.

    `header_by_column` maps each new column to its header. Duplicates use the last non-null value.
    """
    pairs = zip_with(
        headers, values, lambda name, value: struct(name.alias("k"), value.alias("v"))
    )
    paired_df = df.withColumn(
        "_pairs", reverse(F.filter(pairs, lambda pair: pair["v"].isNotNull()))
    )
    pair_keys = col("_pairs.k")
    pair_values = col("_pairs.v")
    return paired_df.withColumns(
        {
            name: lookup_first_value(pair_keys, pair_values, header)
            for name, header in header_by_column.items()
        }
    ).drop("_pairs")
