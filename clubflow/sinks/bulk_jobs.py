"""Bulk CSV jobs for the CRM.

A table is split into a few parts, each sent as one job with one CSV payload. A payload can be far too
large for a single value, so it is built and stored in parallel as numbered chunks of whole records. Only
the first chunk has the header. The upload streams the chunks in order as a single request.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    from_json,
    inline,
    lit,
    max_by,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
)

from clubflow.functions.names import column, quoted
from clubflow.functions.times import ISO_MICROS, ISO_MICROS_ZONED
from clubflow.functions.values import to_csv_line
from clubflow.operators.batching import (
    assign_byte_batches,
    batch_number,
    collect_in_order,
    split_even_parts,
)
from clubflow.operators.columns import fill_null_token, format_timestamps
from clubflow.operators.joins import build_lookup_table
from clubflow.operators.ordering import with_group_row_number
from clubflow.sinks.exports import export_files
from clubflow.sinks.outbox import Outbox
from clubflow.sources.csv_files import CsvFormat, read_csv_records
from clubflow.sources.csv_splits import split_large_files
from clubflow.storage import materialize, passing_folder

OPERATIONS = ("insert", "upsert", "update", "delete", "hardDelete")
COMPLETED_STATE = "JobComplete"
FINAL_STATES = (COMPLETED_STATE, "Failed", "Aborted")
NULL_TOKEN = "#N/A"
REJECTS_FORMAT = CsvFormat(encoding="utf-8", null_words=(NULL_TOKEN,), crlf=False)

# Matches one CSV record as written by this module: quoted and unquoted text up to a line feed.
_CSV_RECORD_PATTERN = r'((?:"[^"]*+"|[^"\n]++)*+)\n'
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


@dataclass(frozen=True)
class BulkJob:
    """Configuration of a CRM bulk job: the operation to run and how to split the rows.

    Inputs of up to `single_part_rows` rows are sent as one part and larger inputs as six. If
    `max_part_bytes` is set, that limit determines the number of parts instead.
    """

    object_name: str
    operation: str
    external_id_field: str | None = None
    single_part_rows: int = 300_000
    max_part_bytes: int | None = None
    piece_rows: int = 2_000

    def __post_init__(self) -> None:
        if self.operation not in OPERATIONS:
            raise ValueError(
                f"operation must be one of {OPERATIONS}, not {self.operation!r}"
            )
        if self.operation == "upsert" and not self.external_id_field:
            raise ValueError("an upsert needs an external id field")

    @property
    def description(self) -> str:
        fields = {"object": self.object_name, "operation": self.operation}
        if self.external_id_field:
            fields["externalIdFieldName"] = self.external_id_field
        return json.dumps({**fields, "contentType": "CSV", "lineEnding": "LF"})


def _with_csv_line(df: DataFrame, col_names: list[str]) -> DataFrame:
    """Replace the given columns with a single CSV-encoded `line` column."""
    formatted_df = fill_null_token(
        format_timestamps(df, ISO_MICROS, ISO_MICROS_ZONED), NULL_TOKEN, col_names
    )
    other_cols = [name for name in df.columns if name not in col_names]
    return formatted_df.select(
        *other_cols,
        concat(to_csv_line(*map(quoted, col_names)), lit("\n")).alias("line"),
    )


def _assign_lines_to_parts(df: DataFrame, key: str, job: BulkJob) -> DataFrame:
    if not job.max_part_bytes:
        return _with_csv_line(
            split_even_parts(df, [key], job.single_part_rows), df.columns
        )
    # Wrap the key in a struct to preserve its type, and therefore its sort order.
    lines_df = _with_csv_line(df.withColumn("_key", struct(key)), df.columns)
    max_header_bytes = sum(2 * len(name.encode()) + 3 for name in df.columns)
    sized_df = lines_df.withColumn("n_bytes", octet_length("line"))
    batched_df = assign_byte_batches(
        sized_df, "n_bytes", job.max_part_bytes - max_header_bytes, ["_key"]
    )
    parts_df = batched_df.withColumn("part_no", col("batch_no").cast("int"))
    return with_group_row_number(parts_df, ["part_no"], ["_key"], "row_no")


def build_csv_chunks(df: DataFrame, key: str, job: BulkJob) -> DataFrame:
    """Serialize rows, sorted by `key`, into one CSV `payload` chunk per `part_no` and `piece_no`."""
    header = concat(to_csv_line(*map(lit, df.columns)), lit("\n"))
    lines_df = _assign_lines_to_parts(df, key, job)
    return (
        lines_df.groupBy(
            "part_no", batch_number("row_no", job.piece_rows).alias("piece_no")
        )
        .agg(
            F.min("row_no").alias("first_row_no"),
            count("*").alias("n_rows"),
            array_join(collect_in_order(col("line")), "").alias("payload"),
        )
        .withColumns(
            {
                "payload_id": format_string("part %d piece %d", "part_no", "piece_no"),
                "payload": concat(
                    when(col("piece_no") == 1, header).otherwise(""), "payload"
                ),
                "job": lit(job.description),
            }
        )
    )


def deliver_bulk(outbox: Outbox, df: DataFrame, key: str, job: BulkJob) -> DataFrame:
    """Open, upload and finish one bulk job per part, and return the CSV chunks.

    The receiver gets a `step` of 'open', 'upload' or 'finish'; each step has one receipt per part.
    A failure in one part does not block the others. A failed or aborted job counts as a failure, even
    after a restart: it may have been partially applied, so it is never retried automatically.
    Deliver the output of `read_bulk_rejects` through a new outbox instead.
    """
    chunks_df = outbox.stage(lambda: build_csv_chunks(df, key, job))
    size_aggs = count("*").alias("n_pieces"), F.sum(octet_length("payload")).alias(
        "n_bytes"
    )
    parts_df = materialize(chunks_df.groupBy("part_no", "job").agg(*size_aggs))

    def with_step(step: str, source_df: DataFrame) -> DataFrame:
        return source_df.withColumns(
            {
                "step": lit(step),
                "payload_id": format_string(f"part %d {step}", "part_no"),
            }
        )

    def part_folder(parent: str) -> Column:
        return concat_ws("/", lit(parent), "part_no")

    n_failed = outbox.send(with_step("open", parts_df))
    opened_df = (
        with_step("open", parts_df)
        .join(outbox.answers(), "payload_id")
        .withColumnRenamed("answer", "opened")
    )
    with passing_folder(outbox.folder) as temp_dir:
        pending_df = outbox.unsent(with_step("upload", chunks_df))
        export_files(
            pending_df.selectExpr(
                "part_no || '/' || piece_no AS file_path", "binary(payload) AS content"
            ),
            temp_dir,
        )
        n_failed += outbox.send(
            with_step("upload", opened_df).withColumn(
                "pieces_folder", part_folder(temp_dir)
            )
        )
    uploaded_df = with_step("upload", opened_df)
    if n_failed:
        uploaded_df = uploaded_df.join(outbox.answers(), "payload_id", "left_semi")
    finish_df = with_step("finish", uploaded_df).withColumn(
        "rejects_folder", part_folder(f"{outbox.folder}/rejects")
    )
    outbox.raise_if_failed(n_failed + outbox.send(finish_df))
    return chunks_df


def parse_sent_rows(chunks_df: DataFrame, col_names: list[str]) -> DataFrame:
    """Parse CSV chunks into rows with `part_no`, `row_no` and each field as the string that was sent."""
    records = regexp_extract_all("payload", lit(_CSV_RECORD_PATTERN))
    fields = regexp_extract_all(concat("record", lit(",")), lit(_CSV_FIELD_PATTERN))

    def unquote_field(index: int) -> str:
        field = f"fields[{index}]"
        unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
        return f"""if(startswith({field}, '"'), {unescaped}, {field}) AS {quoted(col_names[index])}"""

    return (
        chunks_df.select(
            "part_no",
            expr("first_row_no - int(piece_no = 1) AS first_row_no"),
            posexplode(records).alias("place", "record"),
        )
        .select(
            "part_no", expr("first_row_no + place AS row_no"), fields.alias("fields")
        )
        .filter("row_no > 0")
        .selectExpr("part_no", "row_no", *map(unquote_field, range(len(col_names))))
    )


def read_bulk_rejects(outbox: Outbox, col_names: list[str]) -> DataFrame:
    """Return the records the CRM reported as 'failed' or 'unprocessed' for all jobs in a final state."""
    response_schema = "state string, rejects array<struct<outcome: string, uri: string, n_bytes: bigint>>"
    finished_df = (
        outbox.receipts()
        .filter("endswith(payload_id, 'finish')")
        .withColumn("answer", from_json("answer", response_schema))
        .filter("answer.rejects IS NOT NULL")
    )
    files_df = build_lookup_table(
        finished_df, ["payload_id"], answer=max_by("answer", "sent_at")
    ).select(
        regexp_extract("payload_id", r"\d+", 0).cast("int").alias("part_no"),
        col("answer.state").alias("job_state"),
        inline("answer.rejects"),
    )
    files_df = materialize(files_df.withColumn("file_path", col("uri")))
    col_types = dict.fromkeys([*col_names, "sf__Error"], "string")
    records_df = read_csv_records(
        split_large_files(files_df, REJECTS_FORMAT), col_types, REJECTS_FORMAT
    )
    error_text = column("sf__Error").alias("error_text")
    return records_df.join(files_df.drop("uri", "n_bytes"), "file_path").select(
        "part_no",
        "job_state",
        "outcome",
        error_text,
        *map(quoted, col_names),
        "raw_fields",
    )
