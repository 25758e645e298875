"""Read external Parquet files, which may be corrupt or have inconsistent schemas.

Spark's reader does not report which files it skipped, and keeps the leading rows of a partly corrupt file.
Every file is therefore validated first, and Spark scans only those that pass. The rare file that Spark would
skip or misread, because of its name or how it stores a column, is rewritten as a normalized copy during validation.
"""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, substring_index, url_decode
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from clubflow.functions.names import quoted
from clubflow.operators.columns import union_by_name
from clubflow.session import session_settings
from clubflow.sources.files import open_file
from clubflow.storage import (
    resolve_file_system,
    create_dir,
    create_empty_df,
    new_staging_path,
    generate_unique_name,
)
from clubflow.tasks import map_partitions

# Spark interprets these as glob patterns, escape sequences or hidden-file markers.
_UNSAFE_PATH_PATTERN = re.compile(r"[*?\[\]{}\\%+]|/.*:|/[._][^/]*\Z|\._COPYING_\Z")
_SPARK_CODECS = {"UNCOMPRESSED", "SNAPPY", "GZIP", "ZSTD"}


def check_parquet_files(
    files_df: DataFrame, columns: Mapping[str, str], by_position: bool = False
) -> DataFrame:
    """Fully decode each listed file, adding a `problem` if it is invalid or `scan` metadata otherwise.

    When matching by name, a file may have missing or extra columns, but shared columns must have the
    declared types. When matching by position, it must have exactly the declared types in order, under any names.
    """
    declared_schema = to_arrow_schema(StructType.fromDDL(_columns_to_ddl(columns)))
    staging_dir = new_staging_path(files_df.sparkSession)

    def validate_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            with open_file(row) as stream:
                error_message, scan = _check_columns(stream, columns, by_position), None
                if not error_message:
                    file = pq.ParquetFile(stream)
                    names = (
                        file.schema_arrow.names
                        if by_position
                        else declared_schema.names
                    )
                    if _UNSAFE_PATH_PATTERN.search(
                        row["uri"]
                    ) or not _matches_declared_schema(file, names, declared_schema):
                        scan = (
                            _write_normalized_copy(
                                file,
                                row["file_path"],
                                declared_schema,
                                by_position,
                                staging_dir,
                            ),
                            None,
                            None,
                        )
                    else:
                        scan = row["uri"], names, row["file_path"].count("/") + 1
            yield *row.values(), error_message, scan

    validation_fields = StructType.fromDDL(
        "problem string, scan struct<uri: string, names: array<string>, depth: int>"
    )
    return map_partitions(
        files_df, validate_partition, StructType([*files_df.schema, *validation_fields])
    )


def read_valid_parquet_files(
    checked_df: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Read `file_path` and the declared columns from all files that passed validation.

    Files with the same column names share one scan. As with any scan, the paths are held on the driver.
    """
    spark = checked_df.sparkSession
    schema = f"file_path string, {_columns_to_ddl(columns)}"
    valid_df = checked_df.where("problem IS NULL").select("scan.*")
    scan_groups_df = valid_df.groupBy("names", "depth").agg(collect_list("uri"))
    scan_dfs = [create_empty_df(spark, schema)]
    # By default, Spark launches one task per path just to look up its size.
    listing_config = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with session_settings(spark, listing_config):
        for names, depth, uris in scan_groups_df.collect():
            reader = spark.read.option("recursiveFileLookup", "true")
            if names is None:
                scan_dfs.append(reader.schema(schema).parquet(*uris))
                continue
            df = reader.schema(
                _columns_to_ddl(dict(zip(names, columns.values())))
            ).parquet(*uris)
            file_path = substring_index(url_decode("_metadata.file_path"), "/", -depth)
            scan_dfs.append(df.select(file_path, "*").toDF("file_path", *columns))
    return union_by_name(scan_dfs)


def _columns_to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def _check_columns(
    stream: BinaryIO, columns: Mapping[str, str], by_position: bool
) -> str | None:
    try:
        file = pq.ParquetFile(stream)
        actual_fields = [
            (field.name, _to_spark_type(field.type)) for field in file.schema_arrow
        ]
        for batch in file.iter_batches(use_threads=False):
            batch.validate(full=True)
    except (pa.ArrowException, OSError, ValueError) as error:
        # Arrow also reports corrupt content as OSError. Re-read the raw bytes so that a real
        # I/O failure raises and the task is retried.
        stream.seek(0)
        while stream.read(1024**2):
            pass
        return f"unreadable: {error}"
    if by_position:
        is_compatible = [data_type for _, data_type in actual_fields] == list(
            columns.values()
        )
    else:
        is_compatible = all(
            data_type in (columns.get(name, data_type), "void")
            for name, data_type in actual_fields
        )
    return (
        None
        if is_compatible
        else "wrong columns: " + ", ".join(map(" ".join, actual_fields))
    )


def _to_spark_type(arrow_type: pa.DataType) -> str:
    try:
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
    except TypeError:
        return str(arrow_type)


def _matches_declared_schema(
    file: pq.ParquetFile, names: list[str], declared_schema: pa.Schema
) -> bool:
    """Return whether Spark, which is case-insensitive, would read exactly the named columns as declared."""
    expected_fields = {
        name.lower(): (name, data_type)
        for name, data_type in zip(names, declared_schema.types)
    }
    actual_fields = [(field.name, field.type) for field in file.schema_arrow]
    row_groups = map(file.metadata.row_group, range(file.num_row_groups))
    codecs = {
        group.column(index).compression
        for group in row_groups
        for index in range(group.num_columns)
    }
    return (
        len({name.lower() for name, _ in actual_fields}) == len(actual_fields)
        and all(
            expected_fields.get(field[0].lower(), field) == field
            for field in actual_fields
        )
        and codecs <= _SPARK_CODECS
    )


def _write_normalized_copy(
    file: pq.ParquetFile,
    file_path: str,
    declared_schema: pa.Schema,
    by_position: bool,
    folder: str,
) -> str:
    create_dir(folder)
    uri = f"{folder}/{generate_unique_name('copy')}.parquet"
    schema = declared_schema.insert(0, pa.field("file_path", pa.string()))
    fs, path = resolve_file_system(uri)
    with pq.ParquetWriter(path, schema, filesystem=fs) as writer:
        for batch in file.iter_batches(use_threads=False):
            arrays_by_name = dict(
                zip(
                    declared_schema.names if by_position else batch.schema.names,
                    batch.columns,
                )
            )
            arrays = [
                arrays_by_name.get(field.name, pa.nulls(len(batch))).cast(
                    field.type, safe=False
                )
                for field in declared_schema
            ]
            writer.write_batch(
                pa.record_batch(
                    [pa.repeat(file_path, len(batch)), *arrays], schema=schema
                )
            )
    return uri
