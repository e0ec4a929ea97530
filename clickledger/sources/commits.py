"""Commit markers that record completed writes, so an interrupted job can be safely rerun.

Each write goes to its own path, named by a unique token, and is committed only once its marker
exists. Partial output from an interrupted write is therefore never read, and nothing has to be
overwritten or deleted. Assumes a single writer per folder.
"""

import json
import re
import uuid
from typing import Any, NamedTuple

from clickledger.sources.folders import Folder

_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9_.-]*"
_MARKER_PATTERN = re.compile(
    rf"\d+-(?P<token>(?P<name>{_NAME_PATTERN})-[0-9a-f]+)\.json"
)


class Commit(NamedTuple):
    """A committed write."""

    name: str
    token: str
    marker: str


def new_token(name: str) -> str:
    """Generate a unique token for one attempt at the write called `name`."""
    if not re.fullmatch(_NAME_PATTERN, name):
        raise ValueError(
            f"a name may hold only letters, digits, '_', '.' and '-': {name!r}"
        )
    return f"{name}-{uuid.uuid4().hex[:12]}"


class CommitLog:
    """A folder's commit markers, in commit order."""

    def __init__(self, folder: Folder) -> None:
        self._markers = folder / "_commits"

    def all(self) -> list[Commit]:
        """Return all commits, oldest first."""
        matches = filter(None, map(_MARKER_PATTERN.fullmatch, self._markers.names()))
        return [Commit(match["name"], match["token"], match[0]) for match in matches]

    def latest(self) -> dict[str, Commit]:
        """Return the latest commit for each name."""
        return {commit.name: commit for commit in self.all()}

    def add(
        self,
        token: str,
        metadata: dict[str, Any],
        prior_commits: list[Commit] | None = None,
    ) -> Commit:
        """Commit a write by creating its marker, which stores `metadata` for readers.

        Pass the complete list of `prior_commits` to avoid a directory listing.
        """
        marker = f"{len(self.all() if prior_commits is None else prior_commits):09d}-{token}.json"
        self._markers.write_text(marker, json.dumps(metadata))
        return Commit(token.rpartition("-")[0], token, marker)

    def notes(self, commit: Commit) -> dict[str, Any]:
        """Return the metadata stored with a commit."""
        return json.loads(self._markers.read_text(commit.marker))
