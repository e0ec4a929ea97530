"""Compute the items due for delivery from the warehouse and the delivery history."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from clickledger.operators import (
    clicks,
    eligibility,
    events,
    identifiers,
    payloads,
    refunds,
)
from clickledger.operators.history import DeliveryHistory
from clickledger.operators.key_filter import KeyBloomFilter
from clickledger.options import SyncOptions
from clickledger.sources.warehouse import Warehouse
from clickledger.vocabulary import CONVERSION, RETRACTION


@dataclass(frozen=True)
class Backlog:
    """Builds the DataFrames for each stage from source tables to deliverable items.

    Attributes:
        tables: The source tables.
        options: The run configuration.
        history: Previous delivery attempts. Defaults to the warehouse's ledger table.
        offered: Candidate conversion events. Defaults to all events in the lookback window.
        clicked: Users with their click IDs. Resolved from the warehouse by default.
        attempted: Attempts not in `history` whose (event, platform) pairs are also excluded.
    """

    tables: Warehouse
    options: SyncOptions
    history: DeliveryHistory | None = None
    offered: DataFrame | None = None
    clicked: DataFrame | None = None
    attempted: DataFrame | None = None

    def past(self) -> DeliveryHistory:
        """Return the delivery history used to determine eligibility."""
        return self.history or DeliveryHistory.of(self.tables.ledger)

    def all_events(self) -> DataFrame:
        """Return all conversion events, regardless of the lookback window."""
        return events.build_conversion_events(
            self.tables.trials, self.tables.payments, self.options.renewals
        )

    def recent_events(self) -> DataFrame:
        """Return the candidate conversion events for this run."""
        if self.offered is not None:
            return self.offered
        return events.build_conversion_events(
            self.tables.trials,
            self.tables.payments,
            self.options.renewals,
            since=self.options.window_start,
        )

    def users(self, personal: bool = False) -> DataFrame:
        """Return users that have a click ID, optionally with their personal data columns."""
        if self.clicked is not None and not personal:
            return self.clicked
        return clicks.get_users_with_clicks(
            self.tables.user_profiles, self.tables.attribution, personal
        )

    def narrowed_to(self, candidates: DataFrame) -> Self:
        """Restrict the backlog to a few stored events, filtering users and states early."""
        full_history = self.past()
        event_ids = candidates.select("event_id")
        history = replace(
            full_history,
            states=lambda: full_history.states().join(
                event_ids, "event_id", "left_semi"
            ),
        )
        matching_users = clicks.filter_to_matching_users(self.users(), candidates)
        return replace(
            self, history=history, offered=candidates, clicked=matching_users
        )

    def _narrowed_to_recent(self) -> Self:
        """Prune users and states with no recent event at scan time, keeping all due conversions."""
        if self.clicked is not None:
            return self
        tables = self.tables
        full_history = self.past()
        recent = self.offered
        if recent is None:
            candidates = events.get_conversion_candidates(
                tables.trials, tables.payments, self.options.renewals
            )
            recent = events.filter_since(candidates, self.options.window_start)
        user_filter = KeyBloomFilter.of(recent, "user_id")
        event_filter = KeyBloomFilter.of(recent, "event_id")
        profiles = user_filter.narrow(tables.user_profiles)
        touches = user_filter.narrow(tables.attribution)
        history = replace(
            full_history, states=lambda: event_filter.narrow(full_history.states())
        )
        return replace(
            self,
            history=history,
            clicked=clicks.get_users_with_clicks(profiles, touches),
        )

    def assessed_events(self) -> DataFrame:
        """Return recent events with their user's click IDs and per-platform delivery state."""
        return eligibility.add_delivery_state(
            self.recent_events(), self.users(), self.past().states()
        )

    def conversions(self, personal: bool = False) -> DataFrame:
        """Return the due (event, platform) pairs, optionally with personal data columns."""
        due = eligibility.get_due_conversions(self.assessed_events(), self.options)
        if self.attempted is not None:
            due = due.join(
                self.attempted, ["event_id", "event_type", "platform"], "left_anti"
            )
        return (
            clicks.with_personal_data(due, self.tables.user_profiles)
            if personal
            else due
        )

    def assessed_refunds(self) -> DataFrame:
        """Return recent refunds with their original conversions and per-platform retraction state.

        Few previous attempts match these refunds or their users, so the rest are filtered out at
        scan time.
        """
        candidates = events.get_refund_candidates(self.tables.payments)
        history = self.past()
        candidates = events.filter_since(candidates, self.options.window_start)
        recent = events.deduplicate_events(candidates)
        originals = KeyBloomFilter.of(candidates, "user_id").narrow(
            history.originals(recent)
        )
        states = KeyBloomFilter.of(candidates, "event_id").narrow(history.states())
        return refunds.add_retraction_state(
            refunds.match_originals(recent, originals), states
        )

    def retractions(self) -> DataFrame:
        """Return the due (refund, platform) pairs, each with its original conversion."""
        return refunds.get_due_retractions(
            self.assessed_refunds(), self.options.failure_cap
        )

    def items(self) -> DataFrame:
        """Return all due conversions and retractions as items, without personal data."""
        conversions = payloads.to_conversion_items(self.conversions())
        retractions = payloads.to_retraction_items(self.retractions())
        columns = [*payloads.ITEM_COLUMNS, "kind"]
        return conversions.select(columns).union(retractions.select(columns))

    def hashed_conversion_items(self) -> DataFrame:
        """Return due conversion items with the hashed personal data allowed for their platform."""
        enhanced = self.options.enhanced_conversions
        due = self._narrowed_to_recent().conversions(enhanced)
        masked = identifiers.mask_disallowed_personal_data(due, enhanced)
        return payloads.to_conversion_items(
            identifiers.hash_personal_data(masked, self.options)
        )

    def conversion_payloads(self) -> DataFrame:
        """Return due conversions with their payloads, ready to write to an outbox."""
        items = self.hashed_conversion_items()
        return payloads.with_payloads(
            items, CONVERSION, self.tables.action_catalog, self.options
        )

    def retraction_payloads(self) -> DataFrame:
        """Return due retractions with their payloads, ready to write to an outbox."""
        items = payloads.to_retraction_items(self.retractions())
        return payloads.with_payloads(
            items, RETRACTION, self.tables.action_catalog, self.options
        )
