"""Receivers that send outbox payloads to web services, each using its service's request protocol."""

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import urlencode

from clubflow.sinks.bulk_jobs import COMPLETED_STATE, FINAL_STATES
from clubflow.storage import resolve_file_system, create_dir, generate_unique_name
from clubflow.transport import Request, Response, Transport

_UPLOAD_CHUNK_BYTES = 1024**2


def _build_request(
    row: dict, method: str, url: str, body: str, content_type: str = "application/json"
) -> Request:
    headers = {"Content-Type": content_type, "Idempotency-Key": row["idempotency_key"]}
    return Request(method, url, body=body, headers=headers)


@dataclass(frozen=True)
class JsonReceiver:
    """Sends each row's `payload` as JSON, using the row's `method` and `url`."""

    transport: Transport

    def __call__(self, row: dict) -> Response:
        return self.transport(
            _build_request(row, row["method"], row["url"], row["payload"])
        )


@dataclass(frozen=True)
class AudienceReceiver:
    """Sends a batch and its optional session to the advertising service as separate form fields."""

    transport: Transport

    def __call__(self, row: dict) -> Response:
        batch = json.loads(row["payload"])
        session = (
            {"session": json.dumps(batch.pop("session"))} if "session" in batch else {}
        )
        form = urlencode({"payload": json.dumps(batch), **session})
        return self.transport(
            _build_request(
                row,
                row["method"],
                row["url"],
                form,
                "application/x-www-form-urlencoded",
            )
        )


@dataclass(frozen=True)
class _PollingReceiver:
    transport: Transport
    poll_seconds: float = 5.0
    max_polls: int = 720

    def _get(self, url: str) -> Response:
        return self.transport(Request("GET", url))

    def _wait_for(self, status_url: str, is_done: Callable[[dict], bool]) -> Response:
        for _ in range(self.max_polls):
            status = self._get(status_url)
            if (
                is_done(json.loads(status.text))
                if status.ok
                else not status.is_transient
            ):
                return status
            time.sleep(self.poll_seconds)
        return Response(None, failure="the service is still working on it")


@dataclass(frozen=True)
class MarketingReceiver(_PollingReceiver):
    """Submits a batch to the marketing system's async API and polls for per-row results by request ID."""

    def __call__(self, row: dict) -> Response:
        return JsonReceiver(self.transport)(row)

    def results(self, row: dict) -> Response:
        url = f"data/v1/async/{json.loads(row['answer'])['requestId']}"
        status = self._wait_for(
            f"{url}/status", lambda body: body.get("requestStatus") != "Pending"
        )
        return self._get(f"{url}/results") if status.ok else status


@dataclass(frozen=True)
class BulkJobReceiver(_PollingReceiver):
    """Runs the three steps of a CRM bulk job: open, upload and finish."""

    def __call__(self, row: dict) -> Response:
        if row["step"] == "open":
            return self.transport(
                _build_request(row, "POST", "jobs/ingest", row["job"])
            )
        job_url = f"jobs/ingest/{json.loads(row['opened'])['id']}"
        if row["step"] == "finish":
            return self._finish(job_url, row)
        headers = {"Content-Type": "text/csv", "Content-Length": str(row["n_bytes"])}
        body = _stream_staged_chunks(row["pieces_folder"], row["n_pieces"])
        return self.transport(
            Request("PUT", f"{job_url}/batches", body=body, headers=headers)
        )

    def _finish(self, job_url: str, row: dict) -> Response:
        """Close the job unless a previous attempt did, wait for it to end, and save its rejected records.

        The response body holds the job's `state` and `rejects` files. The status is 422 unless the job completed.
        """
        status = self._get(job_url)
        if status.ok and json.loads(status.text)["state"] == "Open":
            status = self.transport(
                _build_request(row, "PATCH", job_url, '{"state": "UploadComplete"}')
            )
        if status.ok:
            status = self._wait_for(job_url, lambda job: job["state"] in FINAL_STATES)
        if not status.ok:
            return status
        create_dir(row["rejects_folder"])
        state = json.loads(status.text)["state"]
        rejects = []
        for outcome, endpoint in (
            ("failed", "failedResults"),
            ("unprocessed", "unprocessedRecords"),
        ):
            uri = f"{row['rejects_folder']}/{generate_unique_name(outcome)}.csv"
            fs, path = resolve_file_system(uri)
            with fs.open_output_stream(path) as sink:
                response = self.transport(
                    Request("GET", f"{job_url}/{endpoint}/", sink=sink)
                )
                if not response.ok:
                    return response
                sink.write(response.content or b"")
                rejects.append({"outcome": outcome, "uri": uri, "n_bytes": sink.tell()})
        response_body = json.dumps({"state": state, "rejects": rejects}).encode()
        if state == COMPLETED_STATE:
            return Response(200, response_body)
        return Response(422, response_body, failure=f"the job ended as {state}")


def _stream_staged_chunks(folder: str, n_parts: int) -> Iterator[bytes]:
    fs, root = resolve_file_system(folder)
    for part_no in range(1, n_parts + 1):
        with fs.open_input_stream(f"{root}/{part_no}") as stream:
            while chunk := stream.read(_UPLOAD_CHUNK_BYTES):
                yield chunk
