"""Configuration for a single API endpoint."""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, time
from typing import Literal
from urllib.parse import quote, urlencode

from clubflow.sources.api.paging import (
    Page,
    Paging,
    PagePosition,
    SinglePage,
    get_by_path,
)
from clubflow.transport import Request, Response

DAY_SEPARATOR = "@"


def _filled(template: object, values: Mapping[str, object]) -> object:
    if isinstance(template, dict):
        return {name: _filled(item, values) for name, item in template.items()}
    if isinstance(template, list):
        return [_filled(item, values) for item in template]
    return template.format(**values) if isinstance(template, str) else template


@dataclass(frozen=True)
class Feed:
    """Defines how to call an endpoint and where to find the records in its responses.

    A pull is the full result an endpoint returns for one `request_key` (such as an account, list or
    parent ID) and, for `daily` feeds, one `request_date`. To request a single day from a non-daily feed,
    suffix the key with the date, e.g. 'main@2025-03-09'. The suffix is not sent to the API.

    source: the feed's name in the page table.
    service: the service name. Feeds of the same service share a base URL, credentials and quota.
    url: path relative to the service's base URL; '{key}' is a placeholder for the request key.
    records: dotted path to the record array; '' for a root array; None to keep the whole body.
    below: path segments from each element of that array to the nested records to extract.
    first_record_only: whether to use only the array's first element, as the rest were not requested.
    parents: dotted paths of fields outside the records to copy onto each record.
    params: parameters sent with every request. Values can use the placeholders '{key}', '{day}',
        '{start}' and '{end}'; the last two are the day's first and last second in Unix time.
        Date-dependent parameters are omitted when no day is given.
    required: a field whose presence makes a response valid even without a record array.
    no_data: a field whose presence marks a response without records as a valid empty result.
    is_json: False for file downloads, which are stored unparsed.
    """

    source: str
    service: str
    url: str
    records: str | None = None
    paging: Paging = SinglePage()
    params: Mapping[str, object] = field(default_factory=dict)
    daily: bool = False
    below: tuple[str, ...] = ()
    first_record_only: bool = False
    parents: tuple[str, ...] = ()
    required: str | None = None
    no_data: str | None = None
    is_json: bool = True
    method: str = "GET"
    params_in: Literal["query", "json", "form"] = "query"

    @property
    def pull_key(self) -> list[str]:
        return ["request_key", "request_date"] if self.daily else ["request_key"]

    def request(
        self,
        key: str,
        day: date | None,
        position: PagePosition,
        extra_params: Mapping[str, str] | None = None,
    ) -> Request:
        """Build the request for one page. Lists and objects in `extra_params` must be JSON-encoded."""
        key = (
            key.removesuffix(f"{DAY_SEPARATOR}{day}") if day and not self.daily else key
        )
        context = {
            "source": self.source,
            "request_key": key,
            "request_date": day,
            "page_no": position.page_no,
            "page_token": position.token,
            "params": extra_params or {},
        }
        url_key = key if self.url == "{key}" else quote(key, safe="")
        if url := self.paging.url(position):
            return Request("GET", url.replace("{key}", url_key), context=context)
        url = self.url.replace("{key}", url_key)
        paging_params = self.paging.params(position)
        params = self._filled_params(key, day)
        for name, value in (extra_params or {}).items():
            params[name] = json.loads(value) if value.startswith(("[", "{")) else value
        if self.params_in == "query":
            return Request(
                self.method, url, {**params, **paging_params}, context=context
            )
        if self.method != "GET":
            params = {**params, **paging_params}
            paging_params = {}
        if self.params_in == "json":
            body = json.dumps(params)
            content_type = "application/json"
        else:
            body = urlencode(params, doseq=True)
            content_type = "application/x-www-form-urlencoded"
        return Request(
            self.method,
            url,
            paging_params,
            body,
            {"Content-Type": content_type},
            context,
        )

    def _filled_params(self, key: str, day: date | None) -> dict[str, object]:
        values: dict[str, object] = {"key": key}
        if day:
            start = int(datetime.combine(day, time(), UTC).timestamp())
            values |= {"day": day, "start": start, "end": start + 86_399}
        return {
            name: _filled(template, values)
            for name, template in self.params.items()
            if day or not re.search(r"\{(day|start|end)\b", str(template))
        }

    def usable_page(self, position: PagePosition, response: Response) -> Page | None:
        """Parse the response into a page. Return None on failure, including errors sent with HTTP 200."""
        if response.status != 200 or response.content is None:
            return None
        if not self.is_json:
            return Page(position, None, response.headers, 1)
        try:
            document = json.loads(response.text)
        except ValueError:
            return None
        if self.records is None:
            is_error = isinstance(document, dict) and "message" in document
            is_valid = isinstance(document, dict | list) and not is_error
            return Page(position, document, response.headers, 1) if is_valid else None
        records = get_by_path(document, self.records)
        if isinstance(records, list):
            return Page(position, document, response.headers, len(records))
        marker_paths = [path for path in (self.required, self.no_data) if path]
        if any(get_by_path(document, path) is not None for path in marker_paths):
            return Page(position, document, response.headers, 0)
        return None
