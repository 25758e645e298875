"""Calling web services from tasks: one request, its retries and its share of a quota."""

import shutil
import time
import urllib.error
import urllib.request
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import islice
from operator import attrgetter
from typing import BinaryIO
from urllib.parse import urlencode, urlsplit


@dataclass(frozen=True)
class Request:
    """One call. `url` is relative to the service's address unless it was handed out in full.

    `context` says what the call is for, such as the account being read. It is not sent; it is there
    for choosing credentials and for logging.

    A `body` too large for memory is given as its chunks, with a Content-Length header. With a `sink`,
    the transport may write a successful answer there instead of returning it.
    """

    method: str
    url: str
    params: Mapping[str, object] = field(default_factory=dict)
    body: str | Iterable[bytes] | None = None
    headers: Mapping[str, str] = field(default_factory=dict)
    context: Mapping[str, object] = field(default_factory=dict)
    sink: BinaryIO | None = None


@dataclass(frozen=True)
class Response:
    """Header names are lower case. A call that got no answer has no status, and says why."""

    status: int | None
    content: bytes | None = None
    headers: Mapping[str, str] = field(default_factory=dict)
    failure: str | None = None

    @property
    def text(self) -> str | None:
        return None if self.content is None else self.content.decode("utf-8", "replace")

    @property
    def ok(self) -> bool:
        return self.status is not None and 200 <= self.status < 300

    @property
    def is_transient(self) -> bool:
        """Whether the same request could succeed a little later."""
        return self.status is None or self.status in (408, 429) or self.status >= 500

    @property
    def error(self) -> str | None:
        if self.ok:
            return None
        return self.failure or (
            f"status {self.status}" if self.status else "no response"
        )


Transport = Callable[[Request], Response]


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests to the service at `base_url`.

    `authorize` runs on the executor for each request and returns headers such as a token or a
    signature. It should look its secret up there, which keeps the secret out of plans and logs.
    Those headers go to the service's own host only, never to a link or redirect to another.
    For a service that wants its credentials elsewhere, wrap the transport in a function that adds them.
    """

    base_url: str
    authorize: Callable[[Request], Mapping[str, str]] | None = None
    timeout_seconds: float = 90

    def __call__(self, request: Request) -> Response:
        url = self._address(request)
        body = request.body.encode() if isinstance(request.body, str) else request.body
        headers = {"Accept": "application/json", **request.headers}
        call = urllib.request.Request(url, body, headers, method=request.method)
        if self.authorize and urlsplit(url)[:2] == urlsplit(self.base_url)[:2]:
            for name, value in self.authorize(request).items():
                call.add_unredirected_header(name, value)
        try:
            answer = urllib.request.urlopen(call, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as refusal:
            answer = refusal
        with answer:
            received = {name.lower(): value for name, value in answer.headers.items()}
            if request.sink and answer.status < 300:
                shutil.copyfileobj(answer, request.sink)
            return Response(answer.status, answer.read(), received)

    def _address(self, request: Request) -> str:
        url = request.url
        if not url.startswith(("https://", "http://")):
            url = f"{self.base_url.rstrip('/')}/{url.lstrip('/')}"
        if request.params:
            url += ("&" if "?" in url else "?") + urlencode(request.params, doseq=True)
        return url


def call_safely(call: Callable[..., Response], *arguments: object) -> Response:
    """The call's response. A timeout or any other error becomes a response without a status."""
    try:
        return call(*arguments)
    except Exception as error:
        return Response(None, failure=f"{type(error).__name__}: {error}")


@dataclass(frozen=True)
class RetryPolicy:
    """How often to try, with a delay that doubles between attempts."""

    attempts: int = 5
    first_delay_seconds: float = 2.0

    def __iter__(self) -> Iterator[int]:
        """Attempt numbers from 1. Asking for another waits out the delay first."""
        yield 1
        for attempt in range(2, self.attempts + 1):
            time.sleep(self.seconds_after(attempt - 1))
            yield attempt

    def seconds_after(self, attempt: int) -> float:
        return self.first_delay_seconds * 2 ** (attempt - 1)


@dataclass(frozen=True)
class RateLimit:
    """A service's rate limit, divided evenly among at most `max_tasks` tasks."""

    requests: int
    seconds: float
    max_tasks: int = 1

    @property
    def task_interval_seconds(self) -> float:
        return self.seconds / self.requests * self.max_tasks


class RateLimiter:
    """Keeps one task's requests apart by its share of a quota.

    The first request waits too, because another task may just have used the same share.
    """

    def __init__(self, quota: RateLimit | None):
        self._interval = quota.task_interval_seconds if quota else 0.0
        self.ready_at = time.monotonic() + self._interval

    def wait(self) -> None:
        if (seconds := self.ready_at - time.monotonic()) > 0:
            time.sleep(seconds)
        self.ready_at = time.monotonic() + self._interval

    def hold(self, seconds: float) -> None:
        """Keep the next request back for at least this long, without waiting now."""
        self.ready_at = max(self.ready_at, time.monotonic() + seconds)


def interleave_by_readiness(
    chains: Iterator[tuple[RateLimiter, Iterator]], look_ahead: int = 10_000
) -> Iterator:
    """The items of all chains, each next one from a chain whose pacer is ready soonest.

    A task thus calls other services while one service's quota holds it back. Chains that share a pacer
    run one after another, in their order. At most `look_ahead` chains are held at a time.
    """
    queues = defaultdict(deque)
    n_held = 0
    ready_at = attrgetter("ready_at")
    while True:
        for pacer, chain in islice(chains, look_ahead - n_held):
            queues[pacer].append(chain)
            n_held += 1
        if not queues:
            return
        pacer = min(queues, key=ready_at)
        try:
            yield next(queues[pacer][0])
        except StopIteration:
            queues[pacer].popleft()
            n_held -= 1
            if not queues[pacer]:
                del queues[pacer]
