"""Sender test doubles that record outgoing requests and inject failures."""

import json
import os
import uuid
from contextlib import suppress
from dataclasses import dataclass
from pathlib import Path

from clickledger import Reply, Request, Sender
from clickledger.delivery.stand_in import FakeSender
from clickledger.operators.batching import LIST_FIELDS
from clickledger.shipping import register_pickle_by_value
from clickledger.vocabulary import PLATFORMS


@dataclass(frozen=True)
class RecordingSender:
    """Writes each request to a separate file before delegating to the wrapped sender."""

    folder: Path
    inner: Sender = FakeSender()

    def __call__(self, request: Request) -> Reply:
        self.folder.mkdir(exist_ok=True)
        (self.folder / uuid.uuid4().hex).write_text(json.dumps(request))
        return self.inner(request)

    def requests(self) -> list[Request]:
        """Return all recorded requests in sorted order."""
        return sorted(
            Request(*json.loads(path.read_text())) for path in self.folder.glob("*")
        )

    def items(self, platform: str, kind: str = "conversion") -> list[dict]:
        """Return the recorded payload items for the given platform and request kind."""
        calls = [
            call
            for call in self.requests()
            if (call.platform, call.kind) == (platform, kind)
        ]
        field = LIST_FIELDS[platform, kind]
        return [item for call in calls for item in json.loads(call.body)[field]]


@dataclass(frozen=True)
class CrashingSender:
    """Simulates executor loss by killing its worker process on matching requests."""

    kind: str
    platforms: tuple[str, ...] = PLATFORMS

    def __call__(self, request: Request) -> Reply:
        if request.kind == self.kind and request.platform in self.platforms:
            os._exit(1)
        return FakeSender()(request)


@dataclass(frozen=True)
class CrashOnceSender:
    """Kills its worker process right after the first delivery, before the reply is persisted."""

    marker: Path
    inner: Sender

    def __call__(self, request: Request) -> Reply:
        reply = self.inner(request)
        with suppress(FileExistsError):
            self.marker.touch(exist_ok=False)
            os._exit(1)
        return reply


@dataclass(frozen=True)
class RecoveringSender:
    """Raises ConnectionError on the first call to each platform, then delegates to FakeSender."""

    folder: Path

    def __call__(self, request: Request) -> Reply:
        marker = self.folder / request.platform
        if not marker.exists():
            marker.touch()
            raise ConnectionError("not up yet")
        return FakeSender()(request)


register_pickle_by_value(__name__)
