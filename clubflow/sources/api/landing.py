"""Fetch API pages on the executors and store each response as a row in a page table.

Requests run in batches called waves. Each stored page records its follow-up requests, so the remaining
work can always be derived from the table and an interrupted job can resume. Pages whose numbers are
known in advance are distributed across tasks. Sequentially paginated requests must run in a single task
and continue in the next wave after a bounded number of pages. Each task interleaves requests to
different services so that their rate limit waits overlap.
"""

import json
import math
import time
from collections.abc import Callable, Generator, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import count, takewhile
from operator import attrgetter

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    from_json,
    greatest,
    lit,
    pmod,
    raise_error,
    try_element_at,
    xxhash64,
)

from clubflow.operators.columns import add_missing_columns, union_by_name
from clubflow.operators.joins import null_safe_join, build_lookup_table
from clubflow.operators.merge import get_latest_per_key
from clubflow.sources.api.catalogue import FEEDS, QUOTAS
from clubflow.sources.api.feed import Feed
from clubflow.sources.api.paging import PagePosition
from clubflow.sources.api.pulls import REQUEST_KEY
from clubflow.sources.tables import SCHEMAS
from clubflow.storage import (
    exists,
    materialize_with_metrics,
    create_empty_df,
    qualify_path,
    generate_unique_name,
)
from clubflow.tasks import map_partitions
from clubflow.transport import (
    RateLimiter,
    RateLimit,
    Request,
    RetryPolicy,
    Transport,
    call_safely,
    interleave_by_readiness,
)

LANDED_SCHEMA = f"""
    {SCHEMAS["vendor_pages"]}, attempt int, error string, settled boolean, params map<string,string>,
    follow struct<page_no: int, page_token: string, until: int, step: int, next_run: boolean>, run_id string
"""

_PULL_KEY = ["source", "request_key", "request_date"]
# Request states. If several apply to a request, the highest value takes precedence.
_DUE, _PENDING, _FAILED, _SETTLED = range(4)
_STORED_HEADERS = ("date", "link", "x-pagination")
_REQUESTS_PER_TASK = 10_000
# Commit output per task so it survives a job failure and a restart does not repeat those API calls.
_COMMIT_PER_TASK_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


@dataclass(frozen=True)
class LandingResult:
    """All `pages` in a landing folder, and the `open_requests` that have no successful response yet.

    Each open request has a `reason`: 'failed', 'pending' (on the service side) or 'out_of_time'. Landing
    the same pulls again retries them.
    """

    pages: DataFrame
    open_requests: DataFrame

    @property
    def is_complete(self) -> bool:
        return self.open_requests.isEmpty()


@dataclass(frozen=True)
class Fetcher:
    """Fetches and stores pages for any combination of feeds.

    transports: the transport for each service.
    quotas: the rate limit for each service, shared across all tasks.
    pages_per_wave, wave_seconds: limits on the sequential pages per pagination chain and on a task's
        total run time before its output is committed. These bound the API calls wasted if an executor
        is lost.
    """

    transports: Mapping[str, Transport]
    feeds: Mapping[str, Feed] = field(default_factory=lambda: FEEDS)
    quotas: Mapping[str, RateLimit] = field(default_factory=lambda: QUOTAS)
    retry: RetryPolicy = RetryPolicy()
    pages_per_wave: int = 1000
    wave_seconds: float = 300

    def land(
        self, pulls_df: DataFrame, folder: str, time_budget_seconds: float = math.inf
    ) -> LandingResult:
        """Fetch all pages for the given pulls and write them to `folder`.

        Each pull requires a `source` and a `request_key`. Optional columns are `request_date`, extra
        `params` (a map or JSON string) and an initial `page_token`. Rerunning with the same folder retries
        only the requests that have not succeeded. No new wave starts once the time budget is exhausted.

        The folder is scanned once, at the start. After that, each wave reads only its own pages and the
        requests of in-progress pulls, which are used to detect pagination cycles.
        """
        deadline = time.monotonic() + time_budget_seconds
        spark = pulls_df.sparkSession
        run_id = generate_unique_name("run")
        folder = qualify_path(spark, folder)
        landed_df = read_landed_pages(spark, folder)
        initial_df = self._first_requests(pulls_df)
        if "request_date" in pulls_df.columns:
            self._require_one_day_per_pull(
                initial_df.select(_PULL_KEY).union(landed_df.select(_PULL_KEY))
            )
        existing_pages_df = null_safe_join(
            landed_df, build_lookup_table(initial_df, _PULL_KEY), _PULL_KEY, "left_semi"
        )
        requests_df, n_due = _merge_request_state(
            initial_df.withColumn("state", lit(_DUE)), existing_pages_df, run_id
        )
        while n_due:
            # Seed page IDs from the clock so they increase across waves and folders.
            first_page_id = time.time_ns()
            due_df = requests_df.filter(col("state") == _DUE)
            wave_path = f"{folder}/wave={first_page_id}"
            n_tasks = max(
                spark.sparkContext.defaultParallelism, n_due // _REQUESTS_PER_TASK
            )
            responses_df = self._fetch(
                self._spread(due_df.drop("state"), n_tasks),
                n_tasks,
                run_id,
                first_page_id,
            )
            responses_df.write.options(**_COMMIT_PER_TASK_OPTIONS).parquet(
                wave_path, partitionBy="source"
            )
            is_settled = col("state") == _SETTLED
            visited_df = null_safe_join(
                requests_df.filter(is_settled),
                build_lookup_table(due_df, _PULL_KEY),
                _PULL_KEY,
                "left_semi",
            )
            retained_df = requests_df.filter(~is_settled).union(visited_df)
            requests_df, n_due = _merge_request_state(
                retained_df, read_landed_pages(spark, wave_path), run_id
            )
            if time.monotonic() >= deadline:
                break
        reason = expr(
            f"decode(state, {_FAILED}, 'failed', {_PENDING}, 'pending', 'out_of_time') AS reason"
        )
        open_requests_df = requests_df.filter(col("state") != _SETTLED).select(
            *REQUEST_KEY, "params", reason
        )
        return LandingResult(read_landed_pages(spark, folder), open_requests_df)

    def _by_source(self, data_type: str, get_value: Callable[[Feed], object]) -> Column:
        """Look up a feed property by each row's `source`. An unknown source fails the job."""
        values_by_source = {
            source: {"value": get_value(feed)} for source, feed in self.feeds.items()
        }
        lookup_map = from_json(
            lit(json.dumps(values_by_source)),
            f"map<string, struct<value: {data_type}>>",
        )
        unknown_source_error = raise_error(
            concat_ws(" ", lit("unknown source"), "source")
        )
        return coalesce(
            try_element_at(lookup_map, col("source")), unknown_source_error
        )["value"]

    def _first_requests(self, pulls_df: DataFrame) -> DataFrame:
        optional_columns = {
            "request_date": "date",
            "page_token": "string",
            "params": "map<string,string>",
        }
        pulls_df = add_missing_columns(
            pulls_df,
            {
                name: lit(None).cast(data_type)
                for name, data_type in optional_columns.items()
            },
        )
        if dict(pulls_df.dtypes)["params"] == "string":
            pulls_df = pulls_df.withColumn(
                "params", from_json("params", optional_columns["params"])
            )
        first_token = self._by_source("string", lambda feed: feed.paging.first.token)
        return pulls_df.select(
            "source",
            col("request_key").cast("string"),
            "request_date",
            self._by_source("int", lambda feed: feed.paging.first.page_no).alias(
                "page_no"
            ),
            coalesce("page_token", first_token).alias("page_token"),
            "params",
        )

    def _require_one_day_per_pull(self, requests_df: DataFrame) -> None:
        """Raise if a non-daily feed has multiple dates for the same request key.

        Pages for different dates would otherwise be treated as newer responses to the same request.
        """
        dated_df = requests_df.filter(
            col("request_date").isNotNull()
            & ~self._by_source("boolean", attrgetter("daily"))
        )
        date_check_df = dated_df.groupBy("source", "request_key").agg(
            expr("min(request_date) < max(request_date) AS mixed")
        )
        if pull := date_check_df.filter("mixed").first():
            raise ValueError(
                f"{pull.source} has several dates under the key {pull.request_key!r}; use daily_pulls"
            )

    def _spread(self, requests_df: DataFrame, n_tasks: int) -> DataFrame:
        """Repartition requests so that each rate-limited service is called by at most `max_tasks` tasks.

        Rate-limited services share a small set of tasks, because a task dedicated to one of them would
        occupy a core while waiting. Pulls are sorted by hash within each partition so that a task can
        interleave requests to all of its services.
        """
        n_cores = lit(requests_df.sparkSession.sparkContext.defaultParallelism)
        max_tasks_by_service = {
            service: quota.max_tasks for service, quota in self.quotas.items()
        }
        n_buckets = self._by_source(
            "int", lambda feed: max_tasks_by_service.get(feed.service, n_tasks)
        )
        service = self._by_source("string", lambda feed: feed.service)
        bucket = pmod(xxhash64(*REQUEST_KEY), n_buckets) + pmod(
            xxhash64(service), n_cores
        )
        partition_id = pmod(bucket, greatest(n_buckets, n_cores)).cast("int")
        return requests_df.repartitionById(n_tasks, partition_id).sortWithinPartitions(
            xxhash64(*_PULL_KEY), "page_no"
        )

    def _fetch(
        self, requests_df: DataFrame, n_tasks: int, run_id: str, first_page_id: int
    ) -> DataFrame:
        def fetch_partition(rows: Iterator[dict]) -> Iterator[tuple]:
            limiters = {
                service: RateLimiter(self.quotas.get(service))
                for service in self.transports
            }
            page_ids = count(first_page_id + TaskContext.get().partitionId(), n_tasks)
            deadline, has_time_left = time.monotonic() + self.wave_seconds, True

            def start_pagination(
                row: dict,
            ) -> tuple[RateLimiter, Iterator[tuple | None]]:
                limiter = limiters[self.feeds[row["source"]].service]
                return limiter, self._follow(row, limiter, lambda: has_time_left)

            for attempt in filter(
                None,
                interleave_by_readiness(
                    map(start_pagination, takewhile(lambda _: has_time_left, rows))
                ),
            ):
                yield next(page_ids), *attempt, run_id
                has_time_left = time.monotonic() < deadline

        return map_partitions(requests_df, fetch_partition, LANDED_SCHEMA)

    def _follow(
        self, row: dict, limiter: RateLimiter, has_time_left: Callable[[], bool]
    ) -> Iterator[tuple | None]:
        """Yield the attempts for a request and for each subsequent page that must be fetched sequentially.

        Yields None to let other requests run during a pause. A request started before the deadline is
        allowed all of its retries.
        """
        feed = self.feeds[row["source"]]
        position = PagePosition(row["page_no"], row["page_token"])
        visited = set()
        while len(visited) < self.pages_per_wave and has_time_left():
            visited.add(position)
            if pause_seconds := feed.paging.pause_seconds(position):
                limiter.hold(pause_seconds)
                yield None
            position = yield from self._ask(feed, row, position, limiter)
            if (
                not position
                or position.until
                or position in visited
                or feed.paging.waits_for_next_run(position)
            ):
                return

    def _ask(
        self, feed: Feed, row: dict, position: PagePosition, limiter: RateLimiter
    ) -> Generator[tuple, None, PagePosition | None]:
        """Fetch one page with retries, yielding a page table row per attempt. Return the next position."""
        key = row["request_key"]
        day = row["request_date"]
        params = row["params"]
        request = feed.request(key, day, position, dict(params or ()))
        for attempt in count(1):
            limiter.wait()
            response = call_safely(self.transports[feed.service], request)
            page = feed.usable_page(position, response)
            next_position = page and feed.paging.after(page)
            is_settled = bool(page) or response.status in feed.paging.end_statuses
            request_fields = (
                feed.source,
                key,
                day,
                position.page_no,
                position.token,
                datetime.now(UTC).replace(tzinfo=None),
            )
            response_fields = (
                response.status,
                tuple(map(response.headers.get, _STORED_HEADERS)),
                response.text,
            )
            outcome_fields = (
                attempt,
                None if is_settled else response.error or "unusable body",
                is_settled,
            )
            follow_up = next_position and (
                *next_position,
                feed.paging.step,
                feed.paging.waits_for_next_run(next_position),
            )
            # Truncated bodies and error payloads can arrive with HTTP 200, so retry those too.
            is_retryable = not is_settled and (
                response.is_transient or response.status == 200
            )
            if should_retry := is_retryable and attempt < self.retry.attempts:
                limiter.hold(self.retry.seconds_after(attempt))
            yield *request_fields, *response_fields, *outcome_fields, params, follow_up
            if not should_retry:
                return next_position


def read_landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's page table, which is partitioned by source so each feed's job scans only its pages."""
    empty_df = create_empty_df(spark, LANDED_SCHEMA)
    if not exists(folder):
        return empty_df
    return spark.read.schema(LANDED_SCHEMA).parquet(folder).select(empty_df.columns)


def _merge_request_state(
    requests_df: DataFrame, pages_df: DataFrame, run_id: str
) -> tuple[DataFrame, int]:
    """Merge page outcomes and follow-up requests. Return the deduplicated requests and the number due."""
    pages_df = pages_df.withColumn("is_own", col("run_id") == run_id)
    page_numbers_expr = (
        "sequence(follow.page_no, nvl(follow.until, follow.page_no), follow.step)"
    )
    follow_up_df = pages_df.filter("follow IS NOT NULL").selectExpr(
        *_PULL_KEY,
        f"explode_outer({page_numbers_expr}) AS page_no",
        "follow.page_token",
        "params",
        f"if(is_own AND follow.next_run, {_PENDING}, {_DUE}) AS state",
    )
    attempted_df = pages_df.filter("settled OR is_own").selectExpr(
        *REQUEST_KEY, "params", f"if(settled, {_SETTLED}, {_FAILED}) AS state"
    )
    merged_df, metrics = materialize_with_metrics(
        get_latest_per_key(
            union_by_name([requests_df, follow_up_df, attempted_df]),
            REQUEST_KEY,
            ["state"],
        ),
        n_due=count_if(col("state") == _DUE),
    )
    return merged_df, metrics["n_due"]


def download(
    links_df: DataFrame, transport: Transport, retry: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Download each distinct `url`, such as an attachment, and return its `content` or `error`.

    Materialize the result before reusing it, or every action will repeat the downloads.
    """

    def download_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            for _ in retry:
                response = call_safely(transport, Request("GET", row["url"]))
                if not response.is_transient:
                    break
            yield row["url"], response.content if response.ok else None, response.error

    urls_df = links_df.select("url").filter("url IS NOT NULL").distinct()
    repartitioned_df = urls_df.repartition(
        links_df.sparkSession.sparkContext.defaultParallelism, "url"
    )
    return map_partitions(
        repartitioned_df, download_partition, "url string, content binary, error string"
    )
