"""Incrementally maintained summary tables that let a run avoid a full ledger scan."""

import hashlib
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from clickledger.operators.clicks import filter_to_matching_users
from clickledger.operators.history import (
    DELIVERY_KEY,
    MERGED_STATE,
    DeliveryHistory,
    combine_states,
    deciding_states,
    latest_originals,
    possible_originals,
)
from clickledger.sources.folders import Folder
from clickledger.sources.ledger import Ledger
from clickledger.sources.upsert import UpsertTable


def delivery_state_table(folder: Folder) -> UpsertTable:
    """Return the upsert table keyed by event ID, platform and family.

    Its increments come from `to_delivery_states`.
    """
    return UpsertTable(folder, DELIVERY_KEY, combine_states, MERGED_STATE)


def originals_table(folder: Folder) -> UpsertTable:
    """Return the upsert table keyed by user and platform.

    Its increments come from `possible_originals`.
    """
    return UpsertTable(
        folder, ["user_id", "platform"], latest_originals, "greatest(old, new)"
    )


def _merge_pending_appends(
    table: UpsertTable,
    ledger: Ledger,
    without: Collection[str],
    to_increment: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert pending ledger appends into the table and return its contents.

    The table always covers a contiguous prefix of the ledger's appends, so appends that follow an
    excluded one are unioned in at read time. If the table already contains an excluded append,
    the ledger is read directly instead. The table is rebuilt if it was built from a different
    ledger or the ledger's history has changed.
    """
    tokens = ledger.append_tokens()
    metadata = table.notes()
    appends, history = list(tokens), ledger.history
    history_state = (
        None if history is None else (history.count(), sorted(history.inputFiles()))
    )

    def build_metadata(append_count: int) -> dict:
        sources = repr((history_state, list(tokens.values())[:append_count]))
        return {
            "appends": append_count,
            "fingerprint": hashlib.sha256(sources.encode()).hexdigest(),
        }

    merged_count = metadata.get("appends", 0)
    target_count = next(
        (idx for idx, name in enumerate(appends) if name in without), len(appends)
    )
    name = f"{len(table.applied())}.upto{target_count}"
    if metadata.get("fingerprint") != build_metadata(merged_count)["fingerprint"]:
        table.rebuild(
            name,
            to_increment(ledger.read(without=appends[target_count:])),
            build_metadata(target_count),
        )
    elif merged_count < target_count:
        table.upsert(
            name,
            to_increment(ledger.appended(*appends[merged_count:target_count])),
            build_metadata(target_count),
        )
    elif merged_count > target_count:
        return to_increment(ledger.read(without))
    if unmerged_appends := [
        name for name in appends[target_count:] if name not in without
    ]:
        return table.read().unionByName(
            to_increment(ledger.appended(*unmerged_appends))
        )
    return table.read()


def load_compacted_history(
    ledger: Ledger, folder: Folder, without: Collection[str] = ()
) -> DeliveryHistory:
    """Load the history for `ledger.read(without)` from summary tables that are updated on access.

    The tables are bucketed by a run's join keys to avoid shuffling them. The ledger remains the
    source of truth: if `folder` is empty, the tables are rebuilt from the ledger.
    """
    states = delivery_state_table(folder / "states")
    originals = originals_table(folder / "originals")
    return DeliveryHistory(
        states=lambda: _merge_pending_appends(states, ledger, without, deciding_states),
        originals=lambda refunds: filter_to_matching_users(
            _merge_pending_appends(originals, ledger, without, possible_originals),
            refunds,
        ),
    )
