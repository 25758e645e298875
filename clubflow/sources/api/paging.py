"""Pagination strategies for API sources.

Each strategy has two roles. During fetching, it determines the next request. During validation, it
provides Column expressions over stored pages that identify a pull's last or next page. These expressions
can reference `page_no`, `headers`, `n_records` and the `envelope` fields that the strategy declares.
"""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    get,
    greatest,
    lit,
    regexp_extract_all,
    when,
)

from clubflow.functions.json_text import is_document, get_json_field

_NEXT_LINK_PATTERN = r'<([^>]*)>[^<]*?;\s*rel="next"'


class PagePosition(NamedTuple):
    """The page to request. If `until` is set, all pages up to that number can be fetched in parallel."""

    page_no: int | None
    token: str | None = None
    until: int | None = None


@dataclass(frozen=True)
class Page:
    """A newly fetched response that passed validation."""

    place: PagePosition
    document: object
    headers: Mapping[str, str]
    n_records: int

    def value(self, path: str) -> object:
        return get_by_path(self.document, path)

    def number(self, path: str) -> int | None:
        text = str(self.value(path))
        return int(text) if re.fullmatch(r"-?[0-9]+", text) else None


def get_by_path(document: object, path: str) -> object:
    """Return the value at a dotted path, or None. An empty path returns the document itself."""
    for key in filter(None, path.split(".")):
        document = document.get(key) if isinstance(document, dict) else None
    return document


def _envelope_text(path: str) -> Column:
    return col(f"envelope.`{path}`")


def _envelope_number(path: str) -> Column:
    return _envelope_text(path).try_cast("bigint")


class Paging:
    """Base class for pagination strategies."""

    first = PagePosition(1)
    # Response body paths that the strategy's Column expressions read.
    envelope: tuple[str, ...] = ()
    # HTTP status codes that signal the end of the data rather than a failure.
    end_statuses: tuple[int, ...] = ()
    # Increment in `page_no` between consecutive pages.
    step = 1

    def params(self, position: PagePosition) -> dict[str, object]:
        return {}

    def url(self, position: PagePosition) -> str | None:
        """Return a URL that overrides the feed's URL and all of its query parameters, or None."""
        return None

    def pause_seconds(self, position: PagePosition) -> float:
        return 0.0

    def waits_for_next_run(self, position: PagePosition) -> bool:
        """Return whether a run that reaches this position defers the request to the next run."""
        return False

    def after(self, page: Page) -> PagePosition | None:
        return None


class NumberedPaging(Paging):
    """Pagination by page number. A pull is complete if no page up to the last one is missing."""

    def page_seq(self) -> Column:
        """Return a stored page's 1-based position in its pull, or null if it has none."""
        return expr("if(page_no >= 1, bigint(page_no), NULL)")

    def last_page(self) -> Column:
        """Return the `page_seq` of the pull's last page, if this page indicates it."""
        raise NotImplementedError


@dataclass(frozen=True)
class SinglePage(NumberedPaging):
    """No pagination: a single response contains the full result."""

    def page_seq(self) -> Column:
        return expr("1L")

    def last_page(self) -> Column:
        return expr("1L")


@dataclass(frozen=True)
class CountedPages(NumberedPaging):
    """Pagination where page 1 reports the page count. Falls back to `default` if the count is missing."""

    count: str
    default: int | None = None
    param: str = "page"

    @property
    def envelope(self) -> tuple[str, ...]:
        return (self.count,)

    def params(self, position: PagePosition) -> dict[str, object]:
        return {self.param: position.page_no}

    def after(self, page: Page) -> PagePosition | None:
        n_pages = page.number(self.count) or 0
        return (
            PagePosition(2, until=n_pages)
            if page.place.page_no == 1 and n_pages > 1
            else None
        )

    def last_page(self) -> Column:
        return when(
            col("page_no") == 1,
            coalesce(_envelope_number(self.count), lit(self.default)),
        )


@dataclass(frozen=True)
class OffsetPages(NumberedPaging):
    """Offset pagination where the page at offset 0 reports the item count. `page_no` holds the offset."""

    total: str
    step: int = 1000
    first = PagePosition(0)

    @property
    def envelope(self) -> tuple[str, ...]:
        return (self.total,)

    def params(self, position: PagePosition) -> dict[str, object]:
        return {"offset": position.page_no, "count": self.step}

    def after(self, page: Page) -> PagePosition | None:
        n_items = page.number(self.total) or 0
        has_more = page.place.page_no == 0 and n_items > self.step
        return PagePosition(self.step, until=n_items - 1) if has_more else None

    def page_seq(self) -> Column:
        is_aligned = f"page_no >= 0 AND page_no % {self.step} = 0"
        return expr(f"if({is_aligned}, page_no div {self.step} + 1, NULL)")

    def last_page(self) -> Column:
        return when(col("page_no") == 0, ceil(_envelope_number(self.total) / self.step))


@dataclass(frozen=True)
class ReportRows(NumberedPaging):
    """Row-based pagination where `page_no` holds the number of a page's first row.

    The first page reports the row count. If it does not, it is treated as the only page.
    """

    step: int = 250_000
    # The service's web interface and its client libraries spell this field differently.
    envelope = ("rowCount", "row_count")

    def params(self, position: PagePosition) -> dict[str, object]:
        return {"offset": position.page_no - 1, "limit": self.step}

    def after(self, page: Page) -> PagePosition | None:
        n_rows = max(page.number(path) or 0 for path in self.envelope)
        return (
            PagePosition(1 + self.step, until=n_rows)
            if page.place.page_no == 1 and n_rows > self.step
            else None
        )

    def page_seq(self) -> Column:
        return expr(f"greatest(bigint(page_no) - 1, 0) div {self.step} + 1")

    def last_page(self) -> Column:
        n_pages = ceil(
            greatest(*map(_envelope_number, self.envelope), lit(1)) / self.step
        )
        return when(self.page_seq() == 1, n_pages)


class OpenEndedPaging(NumberedPaging):
    """Pagination that fetches pages sequentially until a stop condition is met."""

    def params(self, position: PagePosition) -> dict[str, object]:
        return {"page": position.page_no}

    def stops_at(self, page: Page) -> bool:
        raise NotImplementedError

    def is_last(self) -> Column:
        raise NotImplementedError

    def after(self, page: Page) -> PagePosition | None:
        return None if self.stops_at(page) else PagePosition(page.place.page_no + 1)

    def last_page(self) -> Column:
        return when(self.is_last(), col("page_no").cast("bigint"))


@dataclass(frozen=True)
class UntilNoContent(OpenEndedPaging):
    """Paginate until a request returns HTTP 204 or 404."""

    end_statuses = (204, 404)

    def stops_at(self, page: Page) -> bool:
        return False

    def is_last(self) -> Column:
        return lit(False)


@dataclass(frozen=True)
class UntilEndFlag(OpenEndedPaging):
    """Paginate until a page sets the `end` flag or is empty."""

    envelope = ("end",)

    def stops_at(self, page: Page) -> bool:
        return page.value("end") is True or page.n_records == 0

    def is_last(self) -> Column:
        return (_envelope_text("end") == "true") | (col("n_records") == 0)


@dataclass(frozen=True)
class UntilTotal(OpenEndedPaging):
    """Paginate until the reported total is reached or, if none is reported, until a page is not full."""

    size: int = 1000
    envelope = (
        "pagination.pageNumber",
        "pagination.pageSize",
        "pagination.totalAvailable",
    )

    def params(self, position: PagePosition) -> dict[str, object]:
        return {"pageNumber": position.page_no, "pageSize": self.size}

    def stops_at(self, page: Page) -> bool:
        page_no, page_size, total = pagination = [
            page.number(path) for path in self.envelope
        ]
        reached_end = (
            page.n_records < self.size
            if None in pagination
            else page_no * page_size >= total
        )
        return reached_end or page.n_records == 0

    def is_last(self) -> Column:
        page_no, page_size, total = (
            _envelope_number(path).cast("decimal(19,0)") for path in self.envelope
        )
        reached_end = coalesce(
            page_no * page_size >= total, col("n_records") < self.size
        )
        return reached_end | (col("n_records") == 0)


@dataclass(frozen=True)
class UntilNoNextHeader(OpenEndedPaging):
    """The last page's X-Pagination header has an empty `nextPageLink`."""

    size: int = 500

    def params(self, position: PagePosition) -> dict[str, object]:
        return {"pageNumber": position.page_no, "pageSize": self.size}

    def stops_at(self, page: Page) -> bool:
        try:
            next_link = get_by_path(
                json.loads(page.headers.get("x-pagination") or ""), "nextPageLink"
            )
        except ValueError:
            next_link = None
        # Without the header, an empty page is the only signal to stop fetching.
        return next_link == "" or (next_link is None and page.n_records == 0)

    def is_last(self) -> Column:
        header = col("headers.x_pagination")
        return (get_json_field(header, "nextPageLink") == "") & is_document(header)


@dataclass(frozen=True)
class Scroll(OpenEndedPaging):
    """Scroll pagination: the first page returns a search ID that is resent until a page is empty."""

    def params(self, position: PagePosition) -> dict[str, object]:
        return {"search_uid": position.token} if position.token else {}

    def after(self, page: Page) -> PagePosition | None:
        search_id = page.place.token or page.value("meta.search_uid")
        return (
            PagePosition(page.place.page_no + 1, str(search_id))
            if page.n_records and search_id
            else None
        )

    def is_last(self) -> Column:
        return col("n_records") == 0


@dataclass(frozen=True)
class PolledReport(OpenEndedPaging):
    """Start an asynchronous report with the first request, then poll its status.

    The final response contains the report's download URL at the path `file_url`. Each run polls at most
    `max_polls` times. If the report is still pending, the pull stays open and the next run resumes polling.
    """

    poll_url: str
    run_id: str = "id"
    pending: str = "pending"
    succeeded: str = "succeeded"
    file_url: str = "result.url"
    max_polls: int = 10
    poll_seconds: float = 5.0
    envelope = ("status",)

    def url(self, position: PagePosition) -> str | None:
        return position.token and self.poll_url.replace("{run}", position.token)

    def pause_seconds(self, position: PagePosition) -> float:
        return self.poll_seconds * ((position.page_no - 1) % self.max_polls)

    def waits_for_next_run(self, position: PagePosition) -> bool:
        return (position.page_no - 1) % self.max_polls == 0

    def after(self, page: Page) -> PagePosition | None:
        run_id = page.place.token or page.value(self.run_id)
        is_pending = page.value("status") in (None, self.pending)
        return (
            PagePosition(page.place.page_no + 1, str(run_id))
            if run_id and is_pending
            else None
        )

    def is_last(self) -> Column:
        return _envelope_text("status") != self.pending


class ChainedPaging(Paging):
    """Pagination where each page links to the next. A pull is complete if its chain reaches a last page."""

    first = PagePosition(None)

    def next_token(self) -> Column:
        raise NotImplementedError

    def is_last(self) -> Column:
        return self.next_token().isNull()


@dataclass(frozen=True)
class NextToken(ChainedPaging):
    """Cursor pagination: the response body contains an opaque token for the next request."""

    path: str
    param: str = "cursor"

    @property
    def envelope(self) -> tuple[str, ...]:
        return (self.path,)

    def params(self, position: PagePosition) -> dict[str, object]:
        return {} if position.token is None else {self.param: position.token}

    def after(self, page: Page) -> PagePosition | None:
        token = page.value(self.path)
        return None if token is None else PagePosition(None, str(token))

    def next_token(self) -> Column:
        return _envelope_text(self.path)


@dataclass(frozen=True)
class NextUrl(NextToken):
    """Pagination where the response body contains the full URL of the next page."""

    def url(self, position: PagePosition) -> str | None:
        return position.token


@dataclass(frozen=True)
class ChangeCursor(NextToken):
    """An unbounded change feed. A run stops once it has caught up, and the next resumes from its cursor."""

    path: str = "cursor"

    @property
    def envelope(self) -> tuple[str, ...]:
        return (self.path, "has_more")

    def after(self, page: Page) -> PagePosition | None:
        return (
            super().after(page)
            if page.n_records and page.value("has_more") is True
            else None
        )

    def is_last(self) -> Column:
        return (col("n_records") == 0) | ~_envelope_text("has_more").eqNullSafe("true")


@dataclass(frozen=True)
class Keyset(NextToken):
    """Keyset pagination: each page's highest ID is the next request's lower bound, until a page is empty."""

    first = PagePosition(None, "1")

    def after(self, page: Page) -> PagePosition | None:
        return super().after(page) if page.n_records else None

    def next_token(self) -> Column:
        # The sentinel matches no request token, so a page without a bound breaks its chain.
        return coalesce(_envelope_number(self.path).cast("string"), lit("no bound"))

    def is_last(self) -> Column:
        return col("n_records") == 0


@dataclass(frozen=True)
class LinkHeader(ChainedPaging):
    """Pagination that follows the rel="next" URL in the Link header."""

    def url(self, position: PagePosition) -> str | None:
        return position.token

    def after(self, page: Page) -> PagePosition | None:
        match = re.search(_NEXT_LINK_PATTERN, page.headers.get("link") or "")
        return match and PagePosition(None, match[1])

    def next_token(self) -> Column:
        return get(regexp_extract_all("headers.link", lit(_NEXT_LINK_PATTERN), 1), 0)
