"""Archive ledger rows that no longer affect delivery decisions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from clickledger.operators.joins import salted_join
from clickledger.operators.keyed import aggregate_by_key
from clickledger.sources.ledger import Ledger, repartition_by_day

_DELIVERY_KEY = ["event_id", "platform"]


def _pairs(df: DataFrame) -> DataFrame:
    return aggregate_by_key(df, _DELIVERY_KEY, "count(*) AS attempts")


def archive_resolved_failures(ledger: Ledger, archive: Ledger, before: datetime) -> int:
    """Move failed attempts older than `before` to `archive` if their event was successfully sent.

    The `sent` status is terminal for an event ID and platform, so their failures no longer affect
    delivery. The archive is written first, and only the archived rows are then deleted from the
    ledger. If the job is interrupted in between, the next call overwrites that archive append.
    Returns the number of rows moved; if there are none, the ledger is not rewritten.

    After archiving, reports on historical failures or backlogs must read both stores.
    """
    is_old_failure = expr("status = 'failed' AND sent_at IS NOT NULL") & (
        col("sent_at") < lit(before)
    )
    attempts = ledger.read()
    sent_keys = _pairs(attempts.filter("status = 'sent'"))
    resolved = salted_join(
        attempts.filter(is_old_failure), sent_keys, _DELIVERY_KEY, "left_semi"
    )

    archive.create()
    append_name = f"from.{ledger.location().path.rpartition('/')[2]}"
    archived_count = archive.append(
        repartition_by_day(resolved), append_name, verbatim=True, replace=True
    )
    if archived_count:
        archived_keys = _pairs(archive.appended(append_name))

        def exclude_archived(df: DataFrame) -> DataFrame:
            unresolved = salted_join(
                df.filter(is_old_failure), archived_keys, _DELIVERY_KEY, "left_anti"
            )
            return df.filter(~is_old_failure).unionByName(unresolved)

        ledger.keep_only(exclude_archived)
    return archived_count
