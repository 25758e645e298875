"""Determine from stored responses which pulls are complete and which pages belong to them.

A request can have several responses, in which case the latest usable one is its page. Bodies are parsed
once and materialized. Completeness checks read only a few narrow columns and are also materialized. Their
results are joined back to the records on `page_id`, which has no skew and needs no shuffle for up to a
million pages.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    json_object_keys,
    lit,
    max_by,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType

from clubflow.functions.json_text import (
    STRING_TYPE,
    STRING_ARRAY_TYPE,
    is_document,
    parse_document,
)
from clubflow.operators.chains import BROKEN, COMPLETE, follow_chains
from clubflow.operators.columns import union_by_name
from clubflow.operators.joins import (
    broadcast_if_small,
    inner_join_no_left_broadcast,
    null_safe_join,
)
from clubflow.operators.merge import get_latest_per_key
from clubflow.operators.nested import explode_records
from clubflow.sources.api.feed import Feed
from clubflow.sources.api.paging import ChainedPaging, SinglePage
from clubflow.storage import materialize, materialize_with_metrics, create_empty_df

INCOMPLETE = "incomplete"
REQUEST_KEY = ["source", "request_key", "request_date", "page_no", "page_token"]


@dataclass(frozen=True)
class PullResults:
    """All parsed `responses`, the `pages` of complete pulls with their `page_seq`, and a per-pull `report`."""

    responses: DataFrame
    pages: DataFrame
    report: DataFrame

    @property
    def failures(self) -> DataFrame:
        return self.report.filter(col("state") != COMPLETE)


def classify_response_error(expects_json: Column) -> Column:
    """Return an error category based on the `status` and `body` columns, or null for a valid response."""
    status, body = col("status"), col("body")
    # This prefilter avoids parsing most bodies twice. The key could also be written with Unicode escapes.
    may_have_message = body.contains('"message"') | body.contains("\\u00")
    return (
        when(status.isNull(), "no_response")
        .when(status.isin(204, 404), "no_data")
        .when(status != 200, "http_error")
        .when(body.isNull() | (body == ""), "empty_body")
        .when(~expects_json, None)
        .when(~is_document(body), "bad_json")
        .when(
            may_have_message & array_contains(json_object_keys(body), "message"),
            "error_body",
        )
    )


def parse_pages(
    pages: DataFrame, feed: Feed, envelope: Mapping[str, DataType] | None = None
) -> DataFrame:
    """Return the feed's responses with `body` replaced by its parsed contents.

    Adds a `usable` flag, `records` as JSON strings, `n_records`, and an `envelope` struct with
    one field for each dotted path requested by the feed or the caller.
    """
    path_types = {
        **dict.fromkeys(_envelope_paths(feed), STRING_TYPE),
        **(envelope or {}),
    }
    passthrough_cols = [name for name in pages.columns if name != "body"]
    return (
        pages.filter(col("source") == feed.source)
        .select("*", explode(array(_document(feed, path_types))).alias("_document"))
        .select(
            *passthrough_cols,
            *_parsed_body_columns(col("_document"), feed, path_types, path_types),
        )
    )


def _envelope_paths(feed: Feed) -> list[str]:
    return list(
        filter(
            None,
            [
                *feed.paging.envelope,
                *envelope_parent_fields(feed),
                feed.required,
                feed.no_data,
            ],
        )
    )


def _document(feed: Feed, path_types: Mapping[str, DataType]) -> Column:
    payload_types = (
        {"message": STRING_TYPE}
        if feed.records is None
        else {feed.records: STRING_ARRAY_TYPE}
    )
    return parse_document(
        when(col("status") == 200, col("body")), {**path_types, **payload_types}
    )


def _parsed_body_columns(
    document: Column,
    feed: Feed,
    parsed_paths: Collection[str],
    output_paths: Collection[str],
) -> list[Column]:
    """Build the columns that `parse_pages` adds. Any `output_paths` missing from `parsed_paths` are null."""

    def get_field(path: str) -> Column:
        return reduce(getitem, filter(None, path.split(".")), document["root"])

    if feed.records is None:
        is_file = (col("status") == 200) & col("body").isNotNull()
        usable = (
            document.isNotNull() & get_field("message").isNull()
            if feed.is_json
            else is_file
        )
        records = when(usable, array("body"))
    else:
        records = get_field(feed.records)
        usable = (get_field(feed.required) if feed.required else records).isNotNull()
    null_string = lit(None).cast(STRING_TYPE)
    fields = [
        (get_field(path) if path in parsed_paths else null_string).alias(path)
        for path in output_paths
    ]
    return [
        usable.alias("usable"),
        records.alias("records"),
        array_size(records).alias("n_records"),
        *([struct(*fields).alias("envelope")] if fields else []),
    ]


def extract_all_records(pages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Extract every `record` from the feeds' successful responses in one scan, including incomplete pulls."""
    record_arrays = []
    for feed in feeds:
        root = parse_document(col("body"), {feed.records: STRING_ARRAY_TYPE})["root"]
        records = reduce(getitem, filter(None, feed.records.split(".")), root)
        record_arrays.append(when(col("source") == feed.source, records))
    return explode_records(
        pages.filter(col("source").isin([feed.source for feed in feeds]))
        .filter("status = 200")
        .select(
            "source", "page_id", "fetched_at", coalesce(*record_arrays).alias("records")
        )
    )


def envelope_parent_fields(feed: Feed) -> list[str]:
    """Return the feed's parent fields that are outside its record array."""
    return [path for path in feed.parents if not path.startswith(f"{feed.records}.")]


def assess_pulls(
    pages: DataFrame,
    feed: Feed,
    envelope: Mapping[str, DataType] | None = None,
    start_tokens: DataFrame | None = None,
) -> PullResults:
    """Check each of the feed's pulls for completeness. A pull with a missing page contributes no pages.

    `start_tokens` provides a per-pull `start_token` that overrides the default start of its chain.
    """
    parsed_df = materialize(parse_pages(pages, feed, envelope))
    key = feed.pull_key
    if isinstance(feed.paging, ChainedPaging):
        start_token = lit(feed.paging.first.token)
        with_start_df = parsed_df
        if start_tokens is not None:
            with_start_df = null_safe_join(
                parsed_df, start_tokens.select(*key, "start_token"), key, "left"
            )
            start_token = coalesce("start_token", start_token)
        accepted_df, report_df = _assess_chains(
            with_start_df.select(*key, *_chained_page_metadata(feed, start_token)), key
        )
        return PullResults(
            parsed_df,
            inner_join_no_left_broadcast(parsed_df, accepted_df, "page_id"),
            report_df,
        )

    assess_fn = (
        _assess_single if isinstance(feed.paging, SinglePage) else _assess_numbered
    )
    accepted_df, report_df = assess_fn(
        parsed_df.select(*key, *_numbered_page_metadata(feed)), key
    )
    results_df, metrics = materialize_with_metrics(
        union_by_name([report_df, accepted_df]), n_pages=count("page_id")
    )
    accepted_df = broadcast_if_small(
        results_df.select("page_id").dropna(), metrics["n_pages"]
    )
    page_seq = feed.paging.page_seq().cast("int")
    complete_df = parsed_df.join(accepted_df, "page_id", "left_semi").withColumn(
        "page_seq", page_seq
    )
    return PullResults(
        parsed_df, complete_df, results_df.filter("page_id IS NULL").drop("page_id")
    )


def build_numbered_report(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Summarize parsed pages per pull: `state`, `last_page`, `first_missing` and attempt statistics."""
    return _assess_numbered(
        parsed_df.select(*feed.pull_key, *_numbered_page_metadata(feed)), feed.pull_key
    )[1]


def get_pull_states(pages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the `state` of each of the feeds' pulls, keyed by `source`, `request_key` and `day`.

    `day` is null unless the feed is daily. Regardless of the number of feeds, a single scan reduces their
    pages to a common set of metadata columns, which are then assessed together.
    """
    key = ["source", "request_key", "day"]
    states_df = create_empty_df(
        pages.sparkSession, "source string, request_key string, day date, state string"
    )
    if not feeds:
        return states_df
    paths = sorted(
        {
            path
            for feed in feeds
            for path in (*feed.paging.envelope, feed.no_data)
            if path
        }
    )

    def build_page_summary(feed: Feed) -> Column:
        path_types = dict.fromkeys(_envelope_paths(feed), STRING_TYPE)
        day = when(lit(feed.daily), col("request_date")).alias("day")
        document_array = array(_document(feed, path_types))
        return transform(
            document_array,
            lambda document: struct(
                day, *_parsed_body_columns(document, feed, path_types, paths)
            ),
        )[0]

    def build_chain_metadata(feed: Feed) -> Column:
        return struct(*_chained_page_metadata(feed, lit(feed.paging.first.token)))

    request_cols = [
        "source",
        "request_key",
        "page_id",
        "page_no",
        "page_token",
        "fetched_at",
        "status",
        "headers",
    ]
    parsed_df = materialize(
        _select_per_feed(pages, request_cols, feeds, build_page_summary).drop("records")
    )
    if chained_feeds := [
        feed for feed in feeds if isinstance(feed.paging, ChainedPaging)
    ]:
        metadata_df = _select_per_feed(
            parsed_df, key, chained_feeds, build_chain_metadata
        )
        states_df = states_df.union(
            _assess_chains(metadata_df, key)[1].select(*key, "state")
        )
    if numbered_feeds := [feed for feed in feeds if feed not in chained_feeds]:
        metadata_df = _select_per_feed(
            parsed_df,
            key,
            numbered_feeds,
            lambda feed: struct(*_numbered_page_metadata(feed)),
        )
        states_df = states_df.union(
            _assess_numbered(metadata_df, key)[1].select(*key, "state")
        )
    return states_df


def _select_per_feed(
    pages: DataFrame,
    passthrough_cols: Sequence[str],
    feeds: Sequence[Feed],
    build_struct: Callable[[Feed], Column],
) -> DataFrame:
    """Select `passthrough_cols` and the fields of a feed-specific struct from the feeds' pages."""
    source = col("source")
    feed_struct = coalesce(
        *(when(source == feed.source, build_struct(feed)) for feed in feeds)
    )
    return pages.filter(source.isin([feed.source for feed in feeds])).select(
        *passthrough_cols, inline(array(feed_struct))
    )


def _numbered_page_metadata(feed: Feed) -> list[Column]:
    page_seq = feed.paging.page_seq()
    return [
        col("fetched_at"),
        page_seq.alias("own"),
        when(col("usable") & page_seq.isNotNull(), col("page_id")).alias("usable_id"),
        col("status").isin(*feed.paging.end_statuses).alias("says_end"),
        feed.paging.last_page().cast("bigint").alias("claim"),
    ]


def _assess_single(facts: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Return the same result as `_assess_numbered` for single-page pulls, using only one aggregation."""
    pulls_df = facts.groupBy(*key).agg(
        expr(f"nvl2(max(usable_id), '{COMPLETE}', '{INCOMPLETE}') AS state"),
        expr("nvl2(max(usable_id), 1L, NULL) AS last_page"),
        expr("nvl2(max(usable_id), 2L, 1L) AS first_missing"),
        expr("count(*) AS n_responses"),
        expr("max(fetched_at) AS last_attempt"),
        expr("max(usable_id) AS page_id"),
    )
    return pulls_df.select("page_id").dropna(), pulls_df.drop("page_id")


def _assess_numbered(
    facts: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the `page_id` of each page in a complete pull, and the per-pull report.

    Uses two aggregations regardless of pull length. Each usable page marks its own position as present
    and the next as expected, and every response marks position 1 as expected. The lowest position with
    no usable page is the first gap.
    """
    positions_df = (
        facts.selectExpr(
            "*",
            "posexplode(array(nvl(own, 1), nvl2(usable_id, own + 1, 1), 1)) AS (role, page_seq)",
        )
        .groupBy(*key, "page_seq")
        .agg(
            expr("max(usable_id) FILTER (WHERE role = 0) AS page_id"),
            expr("max_by(claim, usable_id) FILTER (WHERE role = 0) AS claim"),
            expr("bool_or(says_end AND own = page_seq) AS says_end"),
            expr("count_if(role = 0) AS n_responses"),
            expr("max(fetched_at) AS last_attempt"),
        )
    )
    last_page = "min(nvl2(page_id, claim, if(says_end, page_seq - 1, NULL)))"
    first_missing = "min(page_seq) FILTER (WHERE page_id IS NULL)"
    report_df = positions_df.groupBy(*key).agg(
        expr(
            f"if({last_page} < {first_missing}, '{COMPLETE}', '{INCOMPLETE}') AS state"
        ),
        expr(f"{last_page} AS last_page"),
        expr(f"{first_missing} AS first_missing"),
        expr("sum(n_responses) AS n_responses"),
        expr("max(last_attempt) AS last_attempt"),
    )
    complete_df = report_df.filter(f"state = '{COMPLETE}'").select(*key, "last_page")
    return (
        null_safe_join(positions_df, complete_df, key)
        .filter("page_seq <= last_page")
        .select("page_id"),
        report_df,
    )


def _chained_page_metadata(feed: Feed, start_token: Column) -> list[Column]:
    no_data = (
        f"page_token IS NULL AND envelope.`{feed.no_data}` IS NOT NULL"
        if feed.no_data
        else "false"
    )
    return [
        *map(col, ["fetched_at", "usable", "page_id"]),
        expr(no_data).alias("no_data"),
        col("page_token").alias("token"),
        feed.paging.next_token().alias("next_token"),
        col("page_token").eqNullSafe(start_token).alias("is_first"),
        feed.paging.is_last().alias("is_last"),
    ]


def _assess_chains(facts: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Return the `page_id` and `page_seq` of each page in a complete chain, and the per-pull report."""
    usable_df = facts.filter("usable").drop("fetched_at", "usable", "no_data")
    links_df = get_latest_per_key(usable_df, [*key, "token"], ["page_id"])
    chains_df, metrics = materialize_with_metrics(
        follow_chains(links_df, key, "page_id").select(
            *key, "page_id", "step", "ending"
        ),
        n_pages=count("*"),
    )
    # A chain with no first page is broken, unless the API reported that it has no data.
    fallback_state = f"if(bool_or(no_data), '{COMPLETE}', '{BROKEN}')"
    report_df = (
        union_by_name([facts.select(*key, "fetched_at", "no_data"), chains_df])
        .groupBy(*key)
        .agg(
            expr(f"nvl(max(ending), {fallback_state}) AS state"),
            expr("count(step) AS n_pages_reached"),
            expr("count_if(step IS NULL) AS n_responses"),
            expr("max(fetched_at) AS last_attempt"),
        )
    )
    accepted_df = chains_df.filter(f"ending = '{COMPLETE}'").selectExpr(
        "page_id", "int(step) AS page_seq"
    )
    return broadcast_if_small(accepted_df, metrics["n_pages"]), report_df


def classify_rejected_pages(pages: DataFrame, expects_json: Column) -> DataFrame:
    """Return the `page_id` and `verdict` of each failed or superseded response."""
    classified_df = materialize(
        pages.select(
            "page_id",
            *REQUEST_KEY,
            classify_response_error(expects_json).alias("verdict"),
        )
    )
    valid_df = classified_df.filter("verdict IS NULL")
    duplicates_df = (
        valid_df.groupBy(*REQUEST_KEY)
        .agg(count("*").alias("n_answers"), F.max("page_id").alias("latest"))
        .filter("n_answers > 1")
    )
    superseded_df = (
        null_safe_join(valid_df, duplicates_df, REQUEST_KEY)
        .filter("page_id < latest")
        .selectExpr("page_id", "'superseded' AS verdict")
    )
    return (
        classified_df.filter("verdict IS NOT NULL")
        .select("page_id", "verdict")
        .union(superseded_df)
    )


def report_runs(
    pages: DataFrame, feed: Feed, max_polls: int | None = None
) -> DataFrame:
    """Return the first terminal `status` of each polled report run, with its `file_url` if it succeeded.

    If `max_polls` is set, polls beyond that limit are ignored.
    """
    paging = feed.paging
    polls_df = parse_pages(pages, feed, {paging.file_url: STRING_TYPE})
    status = col("envelope.status")
    poll_result = struct(
        col("request_date").alias("report_date"),
        status,
        when(status == paging.succeeded, col(f"envelope.`{paging.file_url}`")).alias(
            "file_url"
        ),
    )
    is_final = paging.is_last() & col("page_no").between(1, max_polls or 2**31 - 1)
    sort_key = when(is_final, struct((-col("page_no")).alias("early"), "page_id"))
    return (
        polls_df.groupBy(col("request_key").alias("run_id"))
        .agg(max_by(poll_result, sort_key).alias("answer"))
        .select("run_id", "answer.*")
    )
