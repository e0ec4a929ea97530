"""Recover attempts from runs that stored requests and replies but never wrote to the ledger."""

from pyspark.sql import DataFrame

from clickledger.operators.outcomes import attach_outcomes, to_ledger_rows
from clickledger.operators.replies import decode_replies
from clickledger.options import SyncOptions
from clickledger.sources.folders import Folder
from clickledger.sources.ledger import Ledger
from clickledger.sources.store import TableStore


class UploadRecovery:
    """Logs each answered request exactly once, even with reruns or late-arriving replies.

    Each pass first persists a claim on the requests it will process, then appends their attempts
    under that claim's unique token. If it is interrupted in between, the next pass does the append.

    Args:
        claims: The folder that tracks claimed requests.
    """

    def __init__(self, ledger: Ledger, claims: Folder) -> None:
        self._ledger = ledger
        self._claims = TableStore(claims)

    def record(self, items: DataFrame, replies: DataFrame, options: SyncOptions) -> int:
        """Append attempts for newly answered requests and return the number of rows written."""
        claim_names = self._claims.names()
        unclaimed = replies.select("batch_id")
        if claim_names:
            unclaimed = unclaimed.join(
                self._claims.read(*claim_names), "batch_id", "left_anti"
            )
        if not claim_names or not unclaimed.isEmpty():
            self._claims.write(f"recovery.{len(claim_names) + 1}", unclaimed)

        self._ledger.create()
        logged_appends = set(self._ledger.append_names())
        rows_written = 0
        for claim, token in self._claims.tokens().items():
            if token in logged_appends:
                continue
            claimed_replies = replies.join(
                self._claims.read(claim), "batch_id", "left_semi"
            )
            outcomes = attach_outcomes(items, decode_replies(claimed_replies))
            rows_written += self._ledger.append(
                to_ledger_rows(outcomes, options), token
            )
        return rows_written

    def attempts(self) -> DataFrame:
        """Return the ledger rows appended by all recovery passes."""
        return self._ledger.appended(*self._claims.tokens().values()).drop("sent_date")
