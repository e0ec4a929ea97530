"""A fake sender that simulates platform responses without making network calls."""

import json
from dataclasses import dataclass
from datetime import datetime

from clickledger.delivery.sender import Reply, Request
from clickledger.operators.batching import LIST_FIELDS
from clickledger.shipping import register_pickle_by_value
from clickledger.vocabulary import GOOGLE


def _get_epoch_seconds(item: dict) -> int:
    if "eventTime" in item:
        return item["eventTime"]
    iso_timestamp = item.get("conversion_date_time") or item["adjustment_date_time"]
    return int(datetime.fromisoformat(iso_timestamp).timestamp())


@dataclass(frozen=True)
class FakeSender:
    """Sender that accepts most items and rejects a deterministic subset to exercise retries.

    Attributes:
        reject_every: Reject items whose timestamp in epoch seconds is divisible by this value.
        down: Platforms on which every call times out.
    """

    reject_every: int = 10
    down: tuple[str, ...] = ()

    def __call__(self, request: Request) -> Reply:
        if request.platform in self.down:
            raise TimeoutError("timeout")
        list_field = LIST_FIELDS[request.platform, request.kind]
        items = json.loads(request.body)[list_field]
        rejected = [
            idx
            for idx, item in enumerate(items)
            if _get_epoch_seconds(item) % self.reject_every == 0
        ]
        if request.platform == GOOGLE:
            field_paths = [
                [{"field_name": list_field, "index": idx}] for idx in rejected
            ]
            errors = [
                {"message": "time: rejected", "location": {"field_path_elements": path}}
                for path in field_paths
            ]
            return Reply(json.dumps({"errors": errors}))
        details = [
            {"index": idx, "propertyName": "time", "errorMessage": "rejected"}
            for idx in rejected
        ]
        body = {
            "eventsReceived": len(items) - len(rejected),
            "error": {"details": details},
        }
        return Reply(json.dumps(body), http_status=200)


register_pickle_by_value(__name__)
