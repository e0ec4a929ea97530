"""Production senders for the Google Ads REST API and Microsoft's Conversions API."""

import json
import os
import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from clickledger.delivery.sender import Reply, Request
from clickledger.shipping import register_pickle_by_value
from clickledger.sources.schemas import SCHEMAS
from clickledger.vocabulary import CONVERSION, GOOGLE, RETRACTION

# Public API endpoints and the Google Ads OAuth scope.
MICROSOFT_URL = "https://capi.uet.microsoft.com/v1/{tag_id}/events"
GOOGLE_URL = "https://googleads.googleapis.com/{version}/customers/{customer_id}"
GOOGLE_METHODS = {
    CONVERSION: ":uploadClickConversions",
    RETRACTION: ":uploadConversionAdjustments",
}
GOOGLE_SCOPE = "https://www.googleapis.com/auth/adwords"

TIMEOUT_SECONDS = 60

# HTTP POST function: takes a URL, headers and JSON body; returns the response status and text.
Post = Callable[[str, Mapping[str, str], str], tuple[int, str]]


def https_post(url: str, headers: Mapping[str, str], body: str) -> tuple[int, str]:
    """POST JSON and return the status and text, even for HTTP errors.

    Raises `TimeoutError` if the request times out.
    """
    request = urllib.request.Request(
        url, body.encode(), {"Content-Type": "application/json"}
    )
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        response = urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS)
    except urllib.error.HTTPError as http_error:
        response = http_error
    except urllib.error.URLError as error:
        if isinstance(error.reason, TimeoutError):
            raise error.reason from None
        raise
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class RateLimitPolicy:
    """Per-task rate limit and retry backoff for platform API calls.

    Attributes:
        interval: Minimum duration of each call, in seconds.
        backoffs: Seconds to wait before each retry after an HTTP 429, with jitter applied. A 429
            is returned, and counts as an attempt for the request's items, only once all retries
            are exhausted.
    """

    interval: float = 0.2
    backoffs: tuple[float, ...] = (2, 8, 30, 120, 300)

    def call(
        self, post: Post, url: str, headers: Mapping[str, str], body: str
    ) -> tuple[int, str]:
        """Call `post`, retrying with backoff on HTTP 429, and return the last response."""
        for backoff in (0, *self.backoffs):
            time.sleep(backoff * random.uniform(0.5, 1.5))
            start_time = time.monotonic()
            status, text = post(url, headers, body)
            if status != HTTPStatus.TOO_MANY_REQUESTS:
                break
        time.sleep(max(0, start_time + self.interval - time.monotonic()))
        return status, text


@dataclass(frozen=True)
class MicrosoftSender:
    """Sender that posts events to the UET tag `tag_id`. Replies are stored unmodified."""

    tag_id: str
    token: str = field(repr=False)
    post: Post = https_post
    pace: RateLimitPolicy = RateLimitPolicy()

    def __call__(self, request: Request) -> Reply:
        url = MICROSOFT_URL.format(tag_id=self.tag_id)
        headers = _build_auth_header(self.token)
        status, text = self.pace.call(self.post, url, headers, request.body)
        return Reply(text, status)


@dataclass(frozen=True)
class GoogleSender:
    """Sender that uploads to the Google Ads account `customer_id`.

    Attributes:
        api_version: API version, e.g. "v22". There is no default because Google retires versions.
        access_token: Callable that returns a valid OAuth token for each call.
        login_customer_id: The manager account used to access the account, if any.
    """

    customer_id: str
    api_version: str
    developer_token: str = field(repr=False)
    access_token: Callable[[], str] = field(repr=False)
    login_customer_id: str | None = None
    post: Post = https_post
    pace: RateLimitPolicy = RateLimitPolicy()

    def _call(self, method: str, body: str) -> dict:
        url = (
            GOOGLE_URL.format(version=self.api_version, customer_id=self.customer_id)
            + method
        )
        headers = _build_auth_header(self.access_token()) | {
            "developer-token": self.developer_token
        }
        if self.login_customer_id:
            headers["login-customer-id"] = self.login_customer_id
        status, text = self.pace.call(self.post, url, headers, body)
        if status != 200:
            raise RuntimeError(f"HTTP {status}: {text}")
        return json.loads(text)

    def __call__(self, request: Request) -> Reply:
        response = self._call(GOOGLE_METHODS[request.kind], request.body)
        failures = response.get("partialFailureError", {}).get("details", [])
        errors = [
            _normalize_google_error(error)
            for failure in failures
            for error in failure.get("errors", [])
        ]
        return Reply(json.dumps({"errors": errors}))

    def action_catalog(self, spark: SparkSession) -> DataFrame:
        """Fetch the account's conversion actions. An account has at most a few thousand."""
        search_request = {
            "query": "SELECT conversion_action.name FROM conversion_action"
            " WHERE conversion_action.status != 'REMOVED'"
        }
        actions = []
        while True:
            page = self._call("/googleAds:search", json.dumps(search_request))
            actions += [
                result["conversionAction"] for result in page.get("results", [])
            ]
            if not page.get("nextPageToken"):
                rows = [(action["resourceName"], action["name"]) for action in actions]
                return spark.createDataFrame(rows, SCHEMAS["action_catalog"])
            search_request["pageToken"] = page["nextPageToken"]


def _build_auth_header(token: str) -> dict[str, str]:
    return {"Authorization": f"Bearer {token}"}


def _normalize_google_error(error: dict) -> dict:
    """Map a REST API error to the field names used in stored Google replies."""
    field_path = [
        {"field_name": element.get("fieldName"), "index": element.get("index")}
        for element in error.get("location", {}).get("fieldPathElements", [])
    ]
    return {
        "message": error.get("message"),
        "location": {"field_path_elements": field_path},
    }


class ServiceAccountToken:
    """OAuth token provider for a Google service account. Requires `google-auth` on executors."""

    def __init__(self, key: Mapping[str, str], subject: str | None = None) -> None:
        self._key = dict(key)
        self._subject = subject
        self._credentials = None

    def __reduce__(self) -> tuple:
        return type(self), (self._key, self._subject)

    def __call__(self) -> str:
        try:
            from google.auth.transport.requests import Request as Transport
            from google.oauth2.service_account import Credentials
        except ImportError as error:
            raise RuntimeError(
                "signing in to Google needs google-auth and requests"
            ) from error
        if self._credentials is None:
            self._credentials = Credentials.from_service_account_info(
                self._key, scopes=[GOOGLE_SCOPE], subject=self._subject
            )
        if not self._credentials.valid:
            self._credentials.refresh(Transport())
        return self._credentials.token


REQUIRED_VARIABLES = (
    "CLICKLEDGER_GOOGLE_API_VERSION",
    "CLICKLEDGER_GOOGLE_DEVELOPER_TOKEN",
    "CLICKLEDGER_GOOGLE_KEY_FILE",
    "CLICKLEDGER_MICROSOFT_TAG_ID",
    "CLICKLEDGER_MICROSOFT_TOKEN",
)


@dataclass(frozen=True)
class LiveSender:
    """Sender that routes each request to its platform's sender."""

    google: GoogleSender
    microsoft: MicrosoftSender

    def __call__(self, request: Request) -> Reply:
        return (self.google if request.platform == GOOGLE else self.microsoft)(request)

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str], google_customer_id: str
    ) -> Self:
        """Build a sender from environment variables, first checking that required ones are set."""
        if missing := [
            name for name in REQUIRED_VARIABLES if not environment.get(name)
        ]:
            raise ValueError(
                f"these environment variables are not set: {', '.join(missing)}"
            )
        version, developer_token, key_file, tag_id, token = map(
            environment.get, REQUIRED_VARIABLES
        )
        access_token = ServiceAccountToken(
            json.loads(Path(key_file).read_text()),
            environment.get("CLICKLEDGER_GOOGLE_SUBJECT"),
        )
        manager_id = environment.get("CLICKLEDGER_GOOGLE_LOGIN_CUSTOMER_ID")
        return cls(
            GoogleSender(
                google_customer_id, version, developer_token, access_token, manager_id
            ),
            MicrosoftSender(tag_id, token),
        )


def connect(
    spark: SparkSession, google_customer_id: str
) -> tuple[LiveSender, DataFrame]:
    """Return a sender configured from the environment and the current Google action catalog.

    Fetching the catalog also validates the Google credentials before any item uses an attempt.
    """
    if not google_customer_id:
        raise ValueError("reaching the platforms needs google_customer_id")
    sender = LiveSender.from_environment(os.environ, google_customer_id)
    return sender, sender.google.action_catalog(spark)


register_pickle_by_value(__name__)
