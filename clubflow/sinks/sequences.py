"""Publish payloads in order per key, where a failure blocks all later payloads for that key."""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr

from clubflow.journal import TaskJournal, read_journal, run_journaled
from clubflow.sinks.outbox import RECEIPT_SCHEMA, Outbox, get_accepted_payload_ids
from clubflow.transport import RateLimiter

EVENTS_PER_WAVE = 100_000

_JOURNAL_SCHEMA = (
    f"{RECEIPT_SCHEMA}, sequence string, sequence_no bigint, payload string"
)


class SequenceOutbox(Outbox):
    """An outbox whose payloads also have a non-null `sequence` key and a 1-based `sequence_no`.

    Accepted payloads are written alongside their receipts, in send order.
    """

    def receipts(self) -> DataFrame:
        return read_journal(self.spark, f"{self.folder}/receipts", _JOURNAL_SCHEMA)

    def published(self) -> DataFrame:
        accepted = self.receipts().filter("accepted")
        return accepted.select(
            "sequence", "sequence_no", "payload_id", "payload"
        ).distinct()

    def publish(
        self,
        build_payloads: Callable[[], DataFrame],
        events_per_wave: int = EVENTS_PER_WAVE,
    ) -> DataFrame:
        """Send the sequences in parallel and return the payloads with a `state` column.

        The state is 'sent', 'failed' for a sequence's first failure, or 'not_sent' for payloads after
        it. One sequence cannot be parallelized across tasks, so long sequences are sent in bounded
        batches (waves), each of which persists its receipts before the next starts. A wave reads only
        its own partition of the queue, and no more waves start once every sequence has ended or failed.
        """
        sequence_no = col("sequence_no")
        wave_offset = (sequence_no - 1) - (sequence_no - 1) % events_per_wave
        queue = self.stage(
            lambda: build_payloads().withColumn("n_before", wave_offset),
            partition_by=["n_before"],
        )
        offsets = sorted(
            row.n_before for row in queue.select("n_before").distinct().collect()
        )
        for previous_offset, offset in zip([None, *offsets], offsets):
            wave_payloads = queue.filter(col("n_before") == offset)
            pending = wave_payloads.join(
                self._accepted(offset), "payload_id", "left_anti"
            )
            if previous_offset is not None:
                active_sequences = self._accepted(previous_offset).filter(
                    sequence_no == offset
                )
                if active_sequences.isEmpty():
                    break
                pending = pending.join(active_sequences, "sequence", "left_semi")
            self._send_in_order(pending, self._journal(offset))
        outcomes = (
            self.receipts()
            .groupBy("payload_id")
            .agg(bool_or("accepted").alias("accepted"))
        )
        state_sql = "CASE WHEN accepted THEN 'sent' WHEN NOT accepted THEN 'failed' ELSE 'not_sent' END"
        return (
            queue.drop("n_before")
            .join(outcomes, "payload_id", "left")
            .withColumn("state", expr(state_sql))
        )

    def _journal(self, wave_offset: int) -> str:
        return f"{self.folder}/receipts/after_{wave_offset}"

    def _accepted(self, wave_offset: int) -> DataFrame:
        return read_journal(
            self.spark, self._journal(wave_offset), _JOURNAL_SCHEMA
        ).filter("accepted")

    def _send_in_order(self, pending: DataFrame, journal_folder: str) -> int:
        """Send each sequence in order until its first failure, and return the number of accepted payloads."""
        destination = self.destination
        folder = self.folder

        def send_partition(rows: Iterator[dict], journal: TaskJournal) -> int:
            rate_limiter = RateLimiter(destination.quota)
            accepted_ids = get_accepted_payload_ids(journal)
            n_accepted = 0
            for sequence, events in groupby(rows, itemgetter("sequence")):
                for event in (
                    event for event in events if event["payload_id"] not in accepted_ids
                ):
                    receipts = destination.offer(event, folder, rate_limiter)
                    journal.record(
                        (
                            *receipt,
                            sequence,
                            event["sequence_no"],
                            event["payload"] if receipt.accepted else None,
                        )
                        for receipt in receipts
                    )
                    if not receipts[-1].accepted:
                        break
                    n_accepted += 1
            return n_accepted + len(accepted_ids)

        rate_limit = destination.quota
        n_tasks = (
            rate_limit.max_tasks
            if rate_limit
            else self.spark.sparkContext.defaultParallelism
        )
        ordered = pending.repartition(n_tasks, "sequence").sortWithinPartitions(
            "sequence", "sequence_no"
        )
        return run_journaled(ordered, send_partition, journal_folder, _JOURNAL_SCHEMA)
