"""Export DataFrames for external systems. Exports never overwrite an existing folder."""

from collections.abc import Collection, Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from clubflow.functions.values import empty_as_null, strip_invalid_xml_chars
from clubflow.operators.columns import map_columns, require_valid_column_names
from clubflow.operators.validation import raise_on_failures
from clubflow.operators.warehouse_types import (
    get_byte_limit,
    conform_types,
    infer_warehouse_types,
    build_width_report,
)
from clubflow.session import session_settings
from clubflow.sinks.tables import write_validated
from clubflow.sources.csv_files import STANDARD_CSV_OPTIONS
from clubflow.sources.xml_files import STANDARD_XML_OPTIONS
from clubflow.storage import (
    WriteResult,
    exists,
    resolve_file_system,
    create_dir,
    qualify_path,
)
from clubflow.tasks import map_partitions

CHUNK_ROWS = 500_000


def dated_name(name: str, day: date) -> str:
    """Prefix `name` with a sortable date, e.g. '20250415-contacts'."""
    return f"{day:%Y%m%d}-{name}"


def _export(
    df: DataFrame, folder: str, file_format: str, options: Mapping[str, str]
) -> WriteResult:
    folder = qualify_path(df.sparkSession, folder)
    return write_validated(
        df,
        folder,
        write=lambda output_df: output_df.write.save(folder, file_format, **options),
    )


def export_csv(df: DataFrame, folder: str) -> WriteResult:
    """Write standard CSV files, each with a header. Nulls and empty strings both become empty fields."""
    return _export(df, folder, "csv", {**STANDARD_CSV_OPTIONS, "emptyValue": ""})


def export_xml(df: DataFrame, folder: str) -> WriteResult:
    """Write XML files with one `row` element per row under a `data` root, stripping invalid characters."""
    sanitized_df = map_columns(
        df, ["string"], lambda col: empty_as_null(strip_invalid_xml_chars(col))
    )
    return _export(
        sanitized_df, folder, "xml", {**STANDARD_XML_OPTIONS, "rootTag": "data"}
    )


def export_parquet(
    df: DataFrame, folder: str, chunk_rows: int = CHUNK_ROWS
) -> WriteResult:
    """Write zstd-compressed Parquet files of at most `chunk_rows` rows, with microsecond timestamps."""
    if chunk_rows < 1:
        raise ValueError("a chunk holds at least one row")
    options = {"compression": "zstd", "maxRecordsPerFile": str(chunk_rows)}
    timestamp_settings = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    with session_settings(df.sparkSession, timestamp_settings):
        return _export(require_valid_column_names(df), folder, "parquet", options)


def export_files(files_df: DataFrame, folder: str) -> str:
    """Write each row's `content` to its relative `file_path` in a new folder, and return the folder path."""
    folder = qualify_path(files_df.sparkSession, folder)
    if exists(folder):
        raise FileExistsError(folder)
    create_dir(folder)

    def write_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        fs, root = resolve_file_system(folder)
        for row in rows:
            segments = row["file_path"].split("/")
            if {"", ".", ".."} & set(segments):
                raise ValueError(f"{row['file_path']!r} is not a plain relative path")
            path = "/".join([root, *segments])
            content = row["content"] or b""
            # Skip complete files so a straggling task attempt does not truncate another attempt's output.
            if fs.get_file_info(path).size == len(content):
                continue
            fs.create_dir(path.rpartition("/")[0])
            # Disable compression explicitly, or Arrow would compress files whose names end in '.gz'.
            with fs.open_output_stream(path, compression=None) as stream:
                stream.write(content)
        yield from ()

    result_df = map_partitions(
        files_df.select("file_path", "content"), write_partition, "file_path string"
    )
    result_df.write.format("noop").mode("append").save()
    return folder


def export_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "error",
    wide_cols: Collection[str] = (),
    overrides: Mapping[str, str] | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Write to a SQL warehouse table over JDBC after validating column names and string widths."""
    col_types = infer_warehouse_types(
        require_valid_column_names(df), wide_cols, overrides
    )
    conformed_df = conform_types(df, col_types)
    violations_df = build_width_report(conformed_df, col_types).select(
        concat("column_name", lit("_fits_width")), "n_too_wide"
    )
    raise_on_failures(dict(violations_df.collect()))
    varchar_ddl = [
        f"`{name}` VARCHAR({get_byte_limit(dtype)})"
        for name, dtype in col_types.items()
        if get_byte_limit(dtype)
    ]
    ddl_options = (
        {"createTableColumnTypes": ", ".join(varchar_ddl)} if varchar_ddl else {}
    )
    conformed_df.write.jdbc(url, table, mode, {**ddl_options, **(properties or {})})
