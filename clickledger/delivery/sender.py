"""The sender interface: a caller-supplied function that sends requests to the platforms."""

from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from clickledger.shipping import register_pickle_by_value


class Request(NamedTuple):
    """A batch request for one platform. `body` is the JSON payload."""

    batch_id: str
    platform: str
    kind: str
    body: str


class Reply(NamedTuple):
    """A platform response: the body (see `operators.replies`) and, for Microsoft, HTTP status."""

    body: str | None
    http_status: int | None = None


# A sender is called inside Spark tasks, once per request, so it must be picklable. If it raises,
# all items in that request fail; `TimeoutError` is recorded as a timeout.
Sender = Callable[[Request], Reply]

REPLY_SCHEMA = """batch_id string, platform string, kind string, http_status int, body string,
    timed_out boolean, exception_text string, received_at timestamp"""

_ARROW_REPLY_SCHEMA = pa.schema(
    {
        "batch_id": pa.string(),
        "platform": pa.string(),
        "kind": pa.string(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "timed_out": pa.bool_(),
        "exception_text": pa.string(),
        "received_at": pa.timestamp("us", "UTC"),
    }
)


def _send_request(sender: Sender, request: Request) -> dict:
    """Send one request and return its reply row, capturing errors so other requests continue."""
    try:
        reply = sender(request)
    except Exception as error:
        outcome = {
            "timed_out": isinstance(error, TimeoutError),
            "exception_text": str(error),
        }
    else:
        outcome = {
            "timed_out": False,
            "body": reply.body,
            "http_status": reply.http_status,
        }
    return {
        "batch_id": request.batch_id,
        "platform": request.platform,
        "kind": request.kind,
        "received_at": datetime.now(UTC),
        **outcome,
    }


def send_requests(requests: DataFrame, sender: Sender) -> DataFrame:
    """Return a DataFrame with one reply per request.

    Every Spark action on the result sends the requests again, so write it only once.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_send_request(sender, Request(**row)) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, _ARROW_REPLY_SCHEMA)

    return requests.select(*Request._fields).mapInArrow(send_partition, REPLY_SCHEMA)


register_pickle_by_value(__name__)
