"""Advertising API client that executes one partition of the planned requests."""

from __future__ import annotations

import json
import time
from base64 import b64encode
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from decimal import Decimal
from http.client import HTTPException
from itertools import count, islice
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import TaskContext

_PAGES_PER_BATCH = 200
# Refresh access tokens this many seconds before expiry. Assume a one-hour TTL if none is returned.
_TOKEN_REFRESH_MARGIN_SECONDS = 60
_DEFAULT_TOKEN_TTL_SECONDS = 3600


@dataclass(frozen=True)
class Response:
    """An HTTP response. Status 0 means that no response was received."""

    status: int
    body: str = ""
    retry_after: float | None = None


# Takes a URL, headers and optional form data. Sends a POST if form data is given, otherwise a GET.
Transport = Callable[[str, Mapping[str, str], Mapping[str, str] | None], Response]


def send_http(
    url: str, headers: Mapping[str, str], form: Mapping[str, str] | None
) -> Response:
    request = Request(url, data=urlencode(form).encode() if form else None)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urlopen(request, timeout=300) as response:
            return Response(response.status, response.read().decode(errors="replace"))
    except HTTPError as error:
        retry_after = error.headers.get("Retry-After", "")
        return Response(
            error.code,
            retry_after=float(retry_after) if retry_after.isdecimal() else None,
        )
    except (OSError, HTTPException, UnicodeError):
        return Response(0)


@dataclass(frozen=True)
class ApiSettings:
    """API connection settings. ``connections`` limits the number of concurrent requests."""

    base_url: str
    token_url: str
    client_id: str
    client_secret: str = field(repr=False)
    refresh_token: str = field(repr=False)
    connections: int = 8
    attempts: int = 5
    backoff_seconds: float = 2.0
    token_member: str = "next_page"
    transport: Transport = send_http


class ApiClient:
    """Client for authenticated GET requests that retries on rate limits, network and server errors."""

    def __init__(self, settings: ApiSettings):
        self._settings = settings
        self._access_token = ""
        self._renew_at = float("-inf")

    def _send(
        self, url: str, get_auth_header: Callable[[], str], form=None
    ) -> Response:
        for attempt in count(1):
            response = self._settings.transport(
                url, {"Authorization": get_auth_header()}, form
            )
            is_retryable = response.status in (0, 429) or response.status >= 500
            if not is_retryable or attempt >= self._settings.attempts:
                return response
            time.sleep(
                response.retry_after
                or self._settings.backoff_seconds * 2 ** (attempt - 1)
            )

    def _as_application(self) -> str:
        credentials = f"{self._settings.client_id}:{self._settings.client_secret}"
        return f"Basic {b64encode(credentials.encode()).decode()}"

    def _as_user(self) -> str:
        """Return the Bearer header value, refreshing the OAuth 2.0 token if needed (RFC 6749, section 6)."""
        if time.monotonic() >= self._renew_at:
            form = {
                "grant_type": "refresh_token",
                "refresh_token": self._settings.refresh_token,
            }
            response = self._send(self._settings.token_url, self._as_application, form)
            payload = json.loads(response.body) if response.status == 200 else {}
            if "access_token" not in payload:
                raise PermissionError(
                    f"no access token was granted (HTTP {response.status})"
                )
            self._access_token = payload["access_token"]
            self._renew_at = (
                time.monotonic()
                + payload.get("expires_in", _DEFAULT_TOKEN_TTL_SECONDS)
                - _TOKEN_REFRESH_MARGIN_SECONDS
            )
        return f"Bearer {self._access_token}"

    def get(self, url: str) -> Response:
        response = self._send(url, self._as_user)
        if response.status == 401:
            self._renew_at = float("-inf")
            response = self._send(url, self._as_user)
        return response

    def _next_token(self, body: str | None) -> str | None:
        try:
            token = json.loads(body, parse_int=Decimal, parse_float=Decimal)[
                self._settings.token_member
            ]
        except (ValueError, TypeError, KeyError):
            return None
        if isinstance(token, Decimal) and token and token == token.to_integral_value():
            return f"{token.to_integral_value():f}"
        return token if isinstance(token, str) and token else None

    def pages(self, request: Mapping) -> Iterator[dict]:
        """Paginate a request until the next token is missing or repeated, or a page fails to load."""
        url = request["url"]
        token = request["request_token"]
        seen_tokens = set()
        for page_no in count():
            query = urlencode({request["token_parameter"]: token}) if token else ""
            response = self.get(
                f"{url}{'&' if '?' in url else '?'}{query}" if query else url
            )
            body = response.body if 200 <= response.status < 300 else None
            yield {
                **request,
                "request_token": token,
                "page_no": page_no,
                "fetched_at": datetime.now(UTC),
                "body": body,
                "http_status": response.status,
            }
            seen_tokens.add(token)
            token = self._next_token(body)
            if token is None or token in seen_tokens:
                return


def fetch_partition(
    batches: Iterable[pa.RecordBatch],
    settings: ApiSettings,
    first_page_id: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Stream the pages for a partition's requests. Page ids are interleaved across tasks to stay unique."""
    client = ApiClient(settings)
    page_ids = count(
        first_page_id + TaskContext.get().partitionId(), settings.connections
    )
    requests = (row for batch in batches for row in batch.to_pylist())
    pages = (
        {**page, "page_id": next(page_ids)}
        for request in requests
        for page in client.pages(request)
    )
    while page_batch := list(islice(pages, _PAGES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(page_batch, schema)
