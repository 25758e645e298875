"""Clean column names and values across a DataFrame. Each transformation is a single projection."""

import re
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnan, lit, when

from clubflow.functions.names import RESERVED_SUFFIX, RESERVED_WORDS, column
from clubflow.functions.times import format_time
from clubflow.functions.values import blank_as_null, empty_as_null, hashed, try_parse_as

LOAD_TIMESTAMP_COLUMN = "processed_date"


class ColumnNameError(ValueError):
    """Raised when column names are duplicated or invalid for storage."""


def map_columns(
    df: DataFrame, type_names: Collection[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply `transform` to every column of the given types."""
    transformed_cols = {
        name: transform(column(name))
        for name, dtype in df.dtypes
        if dtype in type_names
    }
    return df.withColumns(transformed_cols) if transformed_cols else df


def parse_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse string columns as the given types. Unparseable values become null."""
    parsed_cols = {
        name: try_parse_as(column(name), dtype)
        for name, dtype in types.items()
        if dtype != "string"
    }
    return df.withColumns(parsed_cols) if parsed_cols else df


def blanks_to_null(df: DataFrame, white_space: bool = False) -> DataFrame:
    """Replace empty strings with null, including whitespace-only strings if `white_space` is set."""
    return map_columns(df, ["string"], blank_as_null if white_space else empty_as_null)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since neither JSON nor downstream CSV consumers support NaN."""
    return map_columns(
        df, ["float", "double"], lambda value: when(~isnan(value), value)
    )


def fill_null_token(
    df: DataFrame, token: str, names: Iterable[str] | None = None
) -> DataFrame:
    """Cast columns to string, replacing null and NaN with `token`."""
    names = df.columns if names is None else names
    fill_value = lit(token)
    string_cols = {
        name: coalesce(column(name).cast("string"), fill_value) for name in names
    }
    return nan_to_null(df).withColumns(string_cols)


def format_timestamps(
    df: DataFrame, pattern: str, zoned_pattern: str | None = None
) -> DataFrame:
    """Format all timestamp columns as strings. Timezone-aware timestamps are rendered in UTC."""
    df = map_columns(df, ["timestamp_ntz"], lambda ts: format_time(ts, pattern))
    return map_columns(
        df, ["timestamp"], lambda ts: format_time(ts, zoned_pattern or pattern)
    )


def hash_identifiers(
    df: DataFrame, names: Iterable[str], normalize: bool = False
) -> DataFrame:
    """Replace personal identifiers with their SHA-256 hashes, preserving nulls."""
    return df.withColumns({name: hashed(column(name), normalize) for name in names})


def add_load_timestamp(
    df: DataFrame, run_time: datetime, wall_zone: str | None = None
) -> DataFrame:
    """Add `run_time` as the load timestamp, stored as local `timestamp_ntz` in `wall_zone` if given."""
    if run_time.tzinfo is None:
        raise ValueError("run_time needs a time zone")
    if wall_zone:
        local_time = run_time.astimezone(ZoneInfo(wall_zone)).replace(tzinfo=None)
        return df.withColumn(
            LOAD_TIMESTAMP_COLUMN, lit(local_time.isoformat()).cast("timestamp_ntz")
        )
    return df.withColumn(
        LOAD_TIMESTAMP_COLUMN, lit(run_time.isoformat()).cast("timestamp")
    )


def add_missing_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add the columns in `defaults` that are missing from `df`, such as the ID used in a request."""
    missing_cols = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing_cols) if missing_cols else df


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def require_distinct_names(names: Iterable[str]) -> None:
    duplicates = [
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    ]
    if duplicates:
        raise ColumnNameError(
            f"several columns would be named {', '.join(sorted(duplicates))}"
        )


def rename_columns(df: DataFrame, rename: Callable[[str], str]) -> DataFrame:
    new_names = [rename(name) for name in df.columns]
    require_distinct_names(new_names)
    return df if new_names == df.columns else df.toDF(*new_names)


def clean_column_names(df: DataFrame) -> DataFrame:
    """Strip one leading underscore if present, otherwise all double quotes. On collision, keep the last column."""
    source_by_alias = {
        name[1:] if name.startswith("_") else name.replace('"', ""): name
        for name in df.columns
    }
    return df.select(
        *(column(source).alias(alias) for alias, source in source_by_alias.items())
    )


def rename_reserved(
    df: DataFrame, reserved: Collection[str] = RESERVED_WORDS
) -> DataFrame:
    """Add a suffix to column names that are reserved words, e.g. 'Tag' becomes 'Tag_column'."""
    reserved_lower = {word.lower() for word in reserved}
    return rename_columns(
        df, lambda name: name + RESERVED_SUFFIX * (name.lower() in reserved_lower)
    )


def require_valid_column_names(
    df: DataFrame, reserved: Collection[str] = RESERVED_WORDS
) -> DataFrame:
    """Raise if any column name is a reserved word (case-insensitive) or contains whitespace."""
    reserved_lower = {word.lower() for word in reserved}
    invalid_names = [
        name
        for name in df.columns
        if name.lower() in reserved_lower or re.search(r"\s", name)
    ]
    if invalid_names:
        raise ColumnNameError(
            f"reserved words or white space in column names: {invalid_names}"
        )
    return df


def sanitize_column_names(
    keys: Iterable[str], suffix: str = "", taken: Collection[str] = ()
) -> dict[str, str]:
    """Map each key found in the data to a unique, valid column name.

    Collisions are resolved with a numeric suffix. Keys that are already valid take priority.
    """

    def sanitize(key: str) -> str:
        name = (re.sub(r"\W+", "_", key).lower() + suffix) or "unnamed"
        return name + RESERVED_SUFFIX if name.upper() in RESERVED_WORDS else name

    name_by_key = {}
    used_names = {name.lower() for name in taken}
    for key in sorted(set(keys), key=lambda key: (sanitize(key) != key + suffix, key)):
        name, counter = sanitize(key), 1
        while name in used_names:
            counter += 1
            name = f"{sanitize(key)}_{counter}"
        used_names.add(name)
        name_by_key[key] = name
    return name_by_key
