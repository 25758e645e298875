"""At-least-once payload delivery that minimizes duplicate sends.

Payloads are persisted before any are sent, and every attempt is logged as a receipt. A restart reads
the same payloads and sends only those without an accepted receipt. If an executor is lost after a
call but before its receipt is persisted, the call is repeated with the same idempotency key.
"""

import hashlib
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import NamedTuple, Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, min_by

from clubflow.journal import TaskJournal, read_journal, run_journaled
from clubflow.operators.joins import build_lookup_table
from clubflow.storage import qualify_path, write_once
from clubflow.transport import (
    RateLimiter,
    RateLimit,
    Response,
    RetryPolicy,
    call_safely,
)

# Takes one outbox row, including its `idempotency_key`, and returns the destination's response.
Receiver = Callable[[dict], Response]

# Appended to a payload ID to identify the receipts for fetching its async results.
RESULTS_SUFFIX = " results"

RECEIPT_SCHEMA = """
    payload_id string, attempt int, accepted boolean, status int, error string, answer string,
    sent_at timestamp_ntz, elapsed_seconds double
"""


class Receipt(NamedTuple):
    payload_id: str
    attempt: int
    accepted: bool
    status: int | None
    error: str | None
    answer: str | None
    sent_at: datetime
    elapsed_seconds: float


@runtime_checkable
class AsyncReceiver(Protocol):
    """A receiver that accepts a payload and processes it asynchronously."""

    def results(self, row: dict) -> Response:
        """Fetch a payload's processing results, using the acceptance response in the row's `answer`."""


class DeliveryError(RuntimeError):
    """Some payloads were not accepted. Their receipts say why, and a rerun sends only those."""


def outbox_only(row: dict) -> Response:
    """No-op receiver for dry runs and for destinations that pull from the outbox."""
    return Response(202)


@dataclass(frozen=True)
class Destination:
    """A delivery target: its receiver, retry policy for transient failures, and rate limit."""

    receiver: Receiver = outbox_only
    retry: RetryPolicy = RetryPolicy()
    quota: RateLimit | None = None

    def offer(
        self, row: dict, delivery_id: str, rate_limiter: RateLimiter
    ) -> list[Receipt]:
        """Send a payload with retries and return one receipt per attempt. Only the last can be accepted."""
        idempotency_key = hashlib.sha256(
            f"{delivery_id}/{row['payload_id']}".encode()
        ).hexdigest()
        receipts = []
        for attempt in self.retry:
            rate_limiter.wait()
            sent_at = datetime.now(UTC).replace(tzinfo=None)
            start_time = time.perf_counter()
            response = call_safely(
                self.receiver, {**row, "idempotency_key": idempotency_key}
            )
            elapsed = time.perf_counter() - start_time
            outcome = (response.ok, response.status, response.error, response.text)
            receipts.append(
                Receipt(row["payload_id"], attempt, *outcome, sent_at, elapsed)
            )
            if not response.is_transient:
                break
        return receipts


def get_accepted_payload_ids(journal: TaskJournal) -> set[str]:
    return {
        payload_id
        for payload_id, accepted in journal.earlier("payload_id", "accepted")
        if accepted
    }


class Outbox:
    """Stores the payloads and receipts of one delivery. Reuse the same folder to resume it."""

    def __init__(
        self, spark: SparkSession, folder: str, destination: Destination = Destination()
    ):
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.destination = destination

    def stage(
        self, build_payloads: Callable[[], DataFrame], partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the staged payloads, calling `build_payloads` only if no previous run staged them."""
        return write_once(
            self.spark, f"{self.folder}/payloads", build_payloads, partition_by
        )

    def receipts(self) -> DataFrame:
        return read_journal(self.spark, f"{self.folder}/receipts", RECEIPT_SCHEMA)

    def answers(self) -> DataFrame:
        """Return each accepted `payload_id` with its earliest successful response body as `answer`."""
        accepted = self.receipts().filter("accepted")
        return build_lookup_table(
            accepted, ["payload_id"], answer=min_by("answer", "sent_at")
        )

    def unsent(self, payloads: DataFrame) -> DataFrame:
        return payloads.join(
            self.receipts().filter("accepted"), "payload_id", "left_anti"
        )

    def send(self, payloads: DataFrame) -> int:
        """Send every pending payload, continuing past failures, and return the failure count."""
        destination = self.destination
        folder = self.folder
        pending = self.unsent(payloads)
        if destination.quota:
            pending = pending.repartition(destination.quota.max_tasks, "payload_id")

        def send_partition(rows: Iterator[dict], journal: TaskJournal) -> int:
            rate_limiter = RateLimiter(destination.quota)
            accepted_ids = get_accepted_payload_ids(journal)
            n_failed = 0
            for row in rows:
                if row["payload_id"] not in accepted_ids:
                    receipts = destination.offer(row, folder, rate_limiter)
                    journal.record(receipts)
                    n_failed += not receipts[-1].accepted
            return n_failed

        return run_journaled(
            pending, send_partition, f"{folder}/receipts", RECEIPT_SCHEMA
        )

    def deliver(
        self, build_payloads: Callable[[], DataFrame], last: str | None = None
    ) -> DataFrame:
        """Stage, send and return the payloads. Failures are raised after the whole phase is attempted.

        Payloads whose `last` column is true are sent in a second phase, once all others are accepted.
        """
        payloads = self.stage(build_payloads)
        phases = (
            [payloads.filter(~col(last)), payloads.filter(last)] if last else [payloads]
        )
        for phase in phases:
            self.raise_if_failed(self.send(phase) + self._fetch_results(phase))
        return payloads

    def _fetch_results(self, payloads: DataFrame) -> int:
        """Fetch async results under separate receipts, so a failed fetch never resends a payload."""
        if not isinstance(self.destination.receiver, AsyncReceiver):
            return 0
        queued = self.answers().join(payloads, "payload_id", "left_semi")
        results_outbox = Outbox(
            self.spark,
            self.folder,
            replace(self.destination, receiver=self.destination.receiver.results),
        )
        return results_outbox.send(
            queued.withColumn("payload_id", concat("payload_id", lit(RESULTS_SUFFIX)))
        )

    def raise_if_failed(self, n_failed: int) -> None:
        if n_failed:
            raise DeliveryError(
                f"{n_failed} payloads were not accepted; see {self.folder}/receipts"
            )
