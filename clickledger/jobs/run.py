"""Stage execution, checkpointing and reporting for a single sync run."""

import logging
import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from enum import StrEnum
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame

from clickledger.delivery.outbox import Outbox
from clickledger.delivery.sender import Sender
from clickledger.jobs.digest import load_compacted_history
from clickledger.operators.history import DeliveryHistory, get_confirmed_deliveries
from clickledger.operators.outcomes import to_ledger_rows
from clickledger.options import SyncOptions
from clickledger.reports.runs import family_report, run_summary
from clickledger.sources.commits import CommitLog, new_token
from clickledger.sources.folders import Folder
from clickledger.sources.ledger import Ledger, LedgerWriteError
from clickledger.sources.warehouse import Warehouse
from clickledger.vocabulary import FAMILIES, REFUND

log = logging.getLogger(__name__)

CONVERSIONS = "conversions"
REFUNDS = "refunds"

_OPTIONS_FILE = "options.json"


@dataclass(frozen=True)
class SyncSetup:
    """The sources, storage and sender shared by all runs of a sync.

    Attributes:
        tables: The input tables.
        ledger: The log of delivery attempts.
        runs: The folder that stores each run's requests and replies. Contains personal data.
        sender: Sends requests to the platforms. Not required for a dry run.
        send_tasks: The maximum number of concurrent calls, for rate-limited platforms.
        digest: A folder for compacted tables that avoid a full ledger scan on each run.
    """

    tables: Warehouse
    ledger: Ledger
    runs: Folder
    sender: Sender | None = None
    send_tasks: int | None = None
    digest: Folder | None = None

    def history(self) -> DeliveryHistory:
        """Return a snapshot of the current delivery history."""
        if self.digest:
            return load_compacted_history(self.ledger, self.digest)
        return DeliveryHistory.of(self.ledger.read())


class Step(StrEnum):
    """A checkpoint within a stage. Each step is persisted before the next begins."""

    PREPARED = "prepared"
    SENT = "sent"
    LOGGED = "logged"


class SyncRun:
    """A sync run, identified by its run id. Restarting it resumes from its persisted state.

    Attributes:
        errors: The errors from the current execution, keyed by stage or event family.
    """

    def __init__(
        self, setup: SyncSetup, options: SyncOptions, run_id: str | None = None
    ) -> None:
        self.setup = setup
        self.options = options
        self.run_id = run_id or default_run_id(options)
        if not re.fullmatch("[A-Za-z0-9][A-Za-z0-9_-]*", self.run_id):
            raise ValueError(
                f"a run id may hold only letters, digits, '_' and '-': {run_id!r}"
            )
        self.folder = setup.runs / self.run_id
        self.errors: dict[str, Exception] = {}

    @classmethod
    def stored(cls, setup: SyncSetup, run_id: str) -> Self:
        """Load a previously started run with its saved options."""
        options = SyncOptions.from_json((setup.runs / run_id).read_text(_OPTIONS_FILE))
        return cls(setup, options, run_id)

    def begin(self) -> None:
        """Validate the settings, save the options under the run id, and update the ledger."""
        if self.options.dry_run:
            raise ValueError("a dry run cannot deliver")
        if not callable(self.setup.sender):
            raise ValueError("a run that delivers needs a sender")
        if not self.options.google_customer_id:
            raise ValueError("a run that delivers needs google_customer_id")
        if not (self.folder / _OPTIONS_FILE).exists():
            self.folder.write_text(_OPTIONS_FILE, self.options.to_json())
        elif self.stored(self.setup, self.run_id).options != self.options:
            raise ValueError(
                f"run {self.run_id} was begun with other options; use a new run id"
            )
        self.setup.ledger.create()
        self._log_stranded_replies()

    def _log_stranded_replies(self) -> None:
        """Log the replies left by an interrupted run to avoid duplicate deliveries.

        Every run does this before recording its start, so only the latest one needs checking.
        """
        start_log = CommitLog(self.setup.runs)
        previous_starts = start_log.all()
        if previous_starts and previous_starts[-1].name == self.run_id:
            return
        for start in previous_starts[-1:]:
            if not (self.setup.runs / start.name / _OPTIONS_FILE).exists():
                continue
            last_run = self.stored(self.setup, start.name)
            logged = self.setup.ledger.append_tokens()
            for stage in last_run.stages():
                if (
                    last_run.append_name(stage) not in logged
                    and last_run.outbox(stage).has_replies()
                ):
                    log.warning(
                        "Logging the replies that %s left", last_run.append_name(stage)
                    )
                    last_run._log_attempts(stage)
        start_log.add(new_token(self.run_id), {}, previous_starts)

    def _log_attempts(self, stage: str, is_last: bool = True) -> None:
        """Append unlogged replies to the ledger. Only the final append completes the stage."""
        outbox = self.outbox(stage)
        name = self.append_name(stage)
        if not is_last:
            outbox.close_part()
        appends = {part: f"{name}.{part}" for part in outbox.parts()}
        for part, append_name in (
            appends | {None: name} if is_last else appends
        ).items():
            self.setup.ledger.append(
                to_ledger_rows(outbox.outcomes_of(part), self.options), append_name
            )

    def stages(self) -> list[str]:
        """Return the names of the stages that have persisted state."""
        return (self.folder / "stages").names()

    def outbox(self, stage: str) -> Outbox:
        """Return the outbox that stores a stage's requests and replies."""
        return Outbox(self.folder / "stages" / stage)

    def append_name(self, stage: str) -> str:
        """Return the name of a stage's ledger append."""
        return f"{self.run_id}.{stage}"

    def prepare(
        self,
        stage: str,
        load_payloads: Callable[[], DataFrame],
        failed_families: Mapping[str, Exception] | None = None,
    ) -> None:
        """Build and persist a stage's requests from the items returned by `load_payloads`.

        A restart reuses the persisted items, so it never resends a rejected one. Requests are
        rebuilt only if none has a reply yet and the ledger version has changed since they were
        stored. `failed_families` are the families that `load_payloads` has to exclude.
        """
        outbox = self.outbox(stage)
        version = self.setup.ledger.version()
        if self._is_logged(stage) or outbox.has_replies():
            return
        is_current = outbox.is_filled() and (
            outbox.size() == 0 or outbox.notes()["ledger_version"] == version
        )
        if not is_current:
            family_errors = {
                family: str(error) for family, error in (failed_families or {}).items()
            }
            metadata = {"ledger_version": version, "failed_families": family_errors}
            outbox.fill(
                load_payloads(), self.options.google_customer_id, notes=metadata
            )
        self.errors.update(failed_families or {})

    def deliver(
        self,
        stage: str,
        load_payloads: Callable[[], DataFrame],
        until: Step = Step.LOGGED,
    ) -> None:
        """Run a stage's remaining steps, from `prepare` through `until`.

        If sending fails partway, the replies so far are logged immediately so that later stages see
        them. A restart sends the rest, unless another run has appended to the ledger in between.
        """
        if self._is_logged(stage):
            return
        self.prepare(stage, load_payloads)
        outbox = self.outbox(stage)
        if held_count := outbox.held_back_count():
            log.warning(
                "Stage %s holds back %d items that cannot be addressed",
                stage,
                held_count,
            )
        if until is Step.PREPARED or outbox.size() == 0:
            return
        new_appends = self.setup.ledger.append_names()[
            outbox.notes()["ledger_version"] :
        ]
        try:
            if set(new_appends) <= set(self.appends()):
                outbox.send(self.setup.sender, self.setup.send_tasks)
        except Exception:
            if outbox.has_replies():
                self._log_attempts(stage, is_last=False)
            raise
        if until is Step.LOGGED:
            self._log_attempts(stage)

    def _is_logged(self, stage: str) -> bool:
        return self.append_name(stage) in self.setup.ledger.append_tokens()

    @contextmanager
    def isolated(self, stage: str) -> Iterator[None]:
        """Catch a stage's exception and record it in `errors` so that the other stages still run.

        A failed ledger write still aborts the run, since later stages would otherwise read a
        ledger that is missing delivered items.
        """
        try:
            yield
        except LedgerWriteError:
            raise
        except Exception as error:
            log.exception("Stage %s of run %s failed", stage, self.run_id)
            self.errors[stage] = error

    def raise_errors(self) -> None:
        """Raise any recorded errors as an `ExceptionGroup`."""
        if self.errors:
            message = f"run {self.run_id} failed in: {', '.join(self.errors)}"
            raise ExceptionGroup(message, list(self.errors.values()))

    def appends(self) -> list[str]:
        """Return the names of this run's ledger appends across all restarts."""
        prefix = self.append_name("")
        return [
            name for name in self.setup.ledger.append_names() if name.startswith(prefix)
        ]

    def attempts(self) -> DataFrame:
        """Read the ledger rows appended by this run."""
        return self.setup.ledger.appended(*self.appends()).drop("sent_date")

    def summary(self) -> DataFrame:
        """Summarise this run's sent, retracted and failed attempts per platform."""
        return run_summary(self.attempts())

    def _filled_outboxes(self) -> list[Outbox]:
        return [
            outbox for outbox in map(self.outbox, self.stages()) if outbox.is_filled()
        ]

    def failed_families(self) -> dict[str, str]:
        """Return the error message for each event family that this run failed to process."""
        families_by_error_key = {REFUNDS: [REFUND]} | {
            family: [family] for family in FAMILIES
        }
        family_errors = {}
        for outbox in self._filled_outboxes():
            family_errors |= outbox.notes()["failed_families"]
        for name, error in self.errors.items():
            family_errors |= dict.fromkeys(
                families_by_error_key.get(name, FAMILIES), str(error)
            )
        return family_errors

    def report(self) -> DataFrame:
        """Report due, held-back, accepted and failed items and errors per family and platform."""
        due_items = [outbox.items() for outbox in self._filled_outboxes()]
        return family_report(due_items, self.attempts(), self.failed_families())

    def rejections(self) -> DataFrame:
        """Return this run's failed attempts with their error messages."""
        failed = self.attempts().filter("status = 'failed'")
        return failed.select("event_id", "event_type", "platform", "error_message")

    def held_back(self) -> DataFrame | None:
        """Return the due items held back as undeliverable, or None if there are none."""
        dfs = [
            outbox.held_back()
            for outbox in self._filled_outboxes()
            if outbox.held_back_count()
        ]
        return reduce(DataFrame.union, dfs).distinct() if dfs else None


def default_run_id(options: SyncOptions) -> str:
    """Derive a run id from the run time, so that a scheduler retry resumes the same run."""
    return f"{options.run_time:%Y%m%dT%H%M%SZ}"
