"""Cursor checkpointing for the ticketing service's paginated feeds.

A chain is the sequence of pages for one box office and endpoint. Pages are written to `ticket_landed_pages`
before the cursor is advanced in `ticket_cursors`, so a failure between the two writes loses no data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from clubflow.operators.chains import BROKEN, COMPLETE, LOOP, follow_chains
from clubflow.operators.joins import null_safe_join
from clubflow.operators.merge import get_latest_per_key
from clubflow.plans.ticket_feeds import (
    BY_SALE_ID,
    CHANGE_ORDER,
    SALE_CHANGES,
    TICKETS,
    quarantine,
    parse_sale_records,
)
from clubflow.session import run_concurrently
from clubflow.sinks.warehouse import Warehouse
from clubflow.sources.api.landing import Fetcher
from clubflow.sources.tables import read_table
from clubflow.sources.ticket_pages import (
    PAGINATION_KEYS,
    to_ticket_pages,
    filter_by_endpoints,
    parse_ticket_pages,
)
from clubflow.storage import materialize, create_empty_df, generate_unique_name
from clubflow.streaming.runner import TIME_BUDGET_SECONDS

# Takes the saved cursors and returns the responses from those cursors onward, in the `ticket_pages` schema.
PageProvider = Callable[[DataFrame], DataFrame]

_CURSOR_SCHEMA = """
    box_office string, endpoint string, n_pages bigint, n_records bigint, resume_cursor string, state string
"""


def ticket_cursor_resume(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Follow each chain through the stored responses, and save the resume cursor for the next run."""
    return advance_cursors(
        read_table(spark, data_dir, "ticket_pages"),
        warehouse or Warehouse.scratch(spark),
    )


def poll_ticket_feeds(
    fetcher: Fetcher,
    chains: DataFrame,
    warehouse: Warehouse,
    time_budget_seconds: float = TIME_BUDGET_SECONDS,
) -> DataFrame:
    """Fetch new pages for each chain from the service, advance the cursors, and return the responses."""
    page_provider = make_live_page_provider(
        fetcher, chains, warehouse, time_budget_seconds
    )
    responses = page_provider(_load_saved_cursors(warehouse, "ticket"))
    advance_cursors(responses, warehouse)
    return responses


def make_live_page_provider(
    fetcher: Fetcher,
    chains: DataFrame,
    warehouse: Warehouse,
    time_budget_seconds: float = TIME_BUDGET_SECONDS,
) -> PageProvider:
    """Return a provider that fetches pages for `chains` from the live ticketing service.

    A chain that exceeds the time budget resumes in the next run. Chains with a cursor loop are skipped
    because they require manual intervention.
    """

    def fetch_pages(saved_cursors: DataFrame) -> DataFrame:
        requests_df = (
            chains.select(*PAGINATION_KEYS)
            .join(saved_cursors, PAGINATION_KEYS, "left")
            .filter(~col("state").eqNullSafe(LOOP))
            .selectExpr(
                "'ticket_' || endpoint AS source",
                "box_office AS request_key",
                "resume_cursor AS page_token",
            )
        )
        landing_dir = warehouse.folder(generate_unique_name("ticket_responses"))
        return to_ticket_pages(
            fetcher.land(requests_df, landing_dir, time_budget_seconds).pages
        )

    return fetch_pages


def sync_tickets(
    page_provider: PageProvider, warehouse: Warehouse, ledger: DataFrame
) -> DataFrame:
    """Incrementally sync the sales feed into `synced_tickets`, starting from the saved cursors.

    The table is initialized from the ledger. Each ticket's latest record in this run replaces its rows, or
    deletes them if it is a tombstone. `run_no` identifies the run that wrote each row. Cursors are saved
    last, so an interrupted run is retried idempotently with the same run number.
    """
    table, feed = "synced_tickets", "synced_sales"
    run_no = warehouse.audit.n_successes("upsert", table) + 1
    with warehouse.audit.operation("upsert", table=table) as outcome:

        def publish(responses: DataFrame, consumed_pages: DataFrame) -> None:
            records = parse_sale_records(consumed_pages)
            changes = SALE_CHANGES.project(records.filter("sale_id IS NOT NULL"))
            latest_changes, _ = run_concurrently(
                warehouse.spark,
                lambda: SALE_CHANGES.checked_copy(
                    get_latest_per_key(changes, ["sale_id"], CHANGE_ORDER)
                ),
                lambda: quarantine(warehouse, feed, responses, records, "sale_id"),
            )
            outcome.written = warehouse.upsert(
                table,
                latest_changes.withColumn("run_no", lit(run_no)),
                ["sale_id"],
                col("is_deleted"),
                TICKETS.with_columns(run_no="int"),
                initial=ledger.withColumn("run_no", lit(0)),
                layout=BY_SALE_ID,
            )
            outcome.n_rows = outcome.written.n_rows

        pages = filter_by_endpoints(
            page_provider(_load_saved_cursors(warehouse, feed)), "sales"
        )
        advance_cursors(pages, warehouse, feed, publish)
    return warehouse.table(table)


def advance_cursors(
    pages: DataFrame,
    warehouse: Warehouse,
    consumer: str = "ticket",
    publish: Callable[[DataFrame, DataFrame], None] | None = None,
) -> DataFrame:
    """Land the pages reachable from the saved cursors, then save and return the new cursors.

    `state` is 'loop' if the chain reaches a previously read cursor, 'broken' if an expected page has no
    valid response, and 'caught_up' otherwise. Counts are cumulative across runs.

    Cursors are tracked separately for each `consumer`. Before they are saved, `publish` is called with
    all parsed responses and the pages consumed in this run.
    """
    parsed_pages = materialize(parse_ticket_pages(pages))
    saved_cursors = _load_saved_cursors(warehouse, consumer)
    visited_pages = materialize(
        _follow_cursor_chain(saved_cursors, parsed_pages, warehouse, consumer)
    )
    consumed_ids = visited_pages.filter("NOT is_last").select("page_id", "page_seq")
    consumed_pages = parsed_pages.drop("body", "reason").join(consumed_ids, "page_id")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append_missing(
            f"{consumer}_landed_pages", consumed_pages, ["page_id"]
        ),
        lambda: publish and publish(parsed_pages, consumed_pages),
    )

    progress = visited_pages.groupBy(*PAGINATION_KEYS).agg(
        expr("count_if(NOT is_last) AS new_pages"),
        expr("sum(n_records) FILTER (WHERE NOT is_last) AS new_records"),
        expr("max_by(next_token, step) FILTER (WHERE NOT is_last) AS new_cursor"),
        expr(f"""CASE WHEN max(ending) = '{LOOP}' OR bool_or(was_read) THEN '{LOOP}'
                     WHEN max(ending) != '{COMPLETE}' AND max_by(has_more, step) THEN '{BROKEN}'
                     ELSE 'caught_up' END AS new_state"""),
    )
    chains = (
        parsed_pages.select(*PAGINATION_KEYS)
        .distinct()
        .join(saved_cursors, PAGINATION_KEYS, "full")
        .join(progress, PAGINATION_KEYS, "left")
    )
    cursors = chains.selectExpr(
        *PAGINATION_KEYS,
        "nvl(n_pages, 0) + nvl(new_pages, 0) AS n_pages",
        "nvl(n_records, 0) + nvl(new_records, 0) AS n_records",
        "if(new_pages > 0, new_cursor, resume_cursor) AS resume_cursor",
        f"coalesce(new_state, state, '{BROKEN}') AS state",
    )
    warehouse.replace(f"{consumer}_cursors", cursors)
    return warehouse.table(f"{consumer}_cursors")


def _load_saved_cursors(warehouse: Warehouse, consumer: str) -> DataFrame:
    if warehouse.exists(f"{consumer}_cursors"):
        return warehouse.table(f"{consumer}_cursors")
    return create_empty_df(warehouse.spark, _CURSOR_SCHEMA)


def _follow_cursor_chain(
    saved_cursors: DataFrame,
    parsed_pages: DataFrame,
    warehouse: Warehouse,
    consumer: str,
) -> DataFrame:
    """Return the pages reachable from the saved cursors. An `is_last` page ends the chain and is not counted."""
    valid_pages = parsed_pages.filter("reason IS NULL").selectExpr(
        *PAGINATION_KEYS,
        "request_cursor AS token",
        "cursor AS next_token",
        "page_id",
        "n_records",
        "has_more",
    )
    start_cursors = saved_cursors.selectExpr(
        *PAGINATION_KEYS, "resume_cursor", "n_pages AS n_saved"
    )
    links = get_latest_per_key(
        valid_pages, [*PAGINATION_KEYS, "token"], ["page_id"]
    ).join(start_cursors, PAGINATION_KEYS, "left")
    was_read_expr = "false"
    if warehouse.exists(f"{consumer}_landed_pages"):
        landed_pages = warehouse.table(f"{consumer}_landed_pages").withColumnRenamed(
            "request_cursor", "token"
        )
        landed_positions = landed_pages.groupBy(*PAGINATION_KEYS, "token").agg(
            F.min("page_seq").alias("landed_seq")
        )
        links = null_safe_join(
            links, landed_positions, [*PAGINATION_KEYS, "token"], "left"
        )
        # Pages landed by a run that stopped before saving its cursors must be reprocessed.
        was_read_expr = "nvl(landed_seq <= n_saved, false)"
    links = links.selectExpr(
        *valid_pages.columns,
        "n_saved",
        "token <=> resume_cursor AS is_first",
        f"{was_read_expr} AS was_read",
        f"n_records = 0 OR {was_read_expr} AS is_last",
    )
    return follow_chains(links, PAGINATION_KEYS, "page_id").selectExpr(
        "*", "nvl(n_saved, 0) + step AS page_seq"
    )
