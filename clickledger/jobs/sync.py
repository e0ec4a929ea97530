"""The sync job: upload new conversions, then retract refunded ones, logging every attempt."""

import logging
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clickledger.jobs.run import (
    CONVERSIONS,
    REFUNDS,
    Step,
    SyncRun,
    SyncSetup,
    default_run_id,
)
from clickledger.operators.backlog import Backlog
from clickledger.operators.history import DeliveryHistory
from clickledger.options import SyncOptions
from clickledger.reports.runs import due_counts, due_preview
from clickledger.sources.schemas import SCHEMAS
from clickledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The conversion families derived from each fact table.
FAMILIES_BY_TABLE = {
    "trials": ("trial",),
    "payments": ("subscription", "document", "chat"),
}

# The stages in execution order, each mapped to the method that builds its payloads.
STAGES = {
    CONVERSIONS: Backlog.conversion_payloads,
    REFUNDS: Backlog.retraction_payloads,
}


@dataclass(frozen=True)
class DryRun:
    """A preview of what a run would deliver. Refunds are matched against the current ledger."""

    backlog: Backlog

    def summary(self) -> DataFrame:
        """Count the due events and items per family."""
        return due_counts(self.backlog.items())

    def preview(self) -> DataFrame:
        """Return the first few due conversions per family and platform."""
        return due_preview(self.backlog.conversions())


def _make_payload_loader(
    run: SyncRun, stage: str, tables: Warehouse
) -> Callable[[], DataFrame]:
    return lambda: STAGES[stage](Backlog(tables, run.options, run.setup.history()))


def _prepare_healthy_families(run: SyncRun) -> None:
    """Prepare the conversions stage. If exactly one fact table is unreadable, skip its families.

    All families share one query plan. Tables are only read individually to diagnose a failure.
    """
    tables = run.setup.tables
    try:
        run.prepare(CONVERSIONS, _make_payload_loader(run, CONVERSIONS, tables))
    except Exception:
        errors = [
            (name, error) for name in FAMILIES_BY_TABLE if (error := tables.fault(name))
        ]
        if len(errors) != 1:
            raise
        ((name, error),) = errors
        log.error("Run %s goes on without the table %s: %s", run.run_id, name, error)
        empty_df = run.folder.spark.createDataFrame([], SCHEMAS[name]).limit(0)
        load_payloads = _make_payload_loader(
            run, CONVERSIONS, tables.replace(**{name: empty_df})
        )
        run.prepare(
            CONVERSIONS, load_payloads, dict.fromkeys(FAMILIES_BY_TABLE[name], error)
        )


def run_stage(run: SyncRun, stage: str, until: Step = Step.LOGGED) -> None:
    """Deliver the items due in one of the `STAGES`, based on the current ledger state."""
    with run.isolated(stage):
        if stage == CONVERSIONS:
            _prepare_healthy_families(run)
        run.deliver(stage, _make_payload_loader(run, stage, run.setup.tables), until)


def run_sync(
    setup: SyncSetup,
    options: SyncOptions,
    *,
    run_id: str | None = None,
    stages: Collection[str] = tuple(STAGES),
    stop_after: tuple[str, Step] | None = None,
) -> SyncRun | DryRun:
    """Run the sync, or resume the run with the given id. With `options.dry_run`, only plan it.

    Conversions are logged before refunds are matched, so a purchase can be uploaded and
    retracted in one run. Rejected items are not errors and are retried in the next run. A failed
    stage, or a family whose table is unreadable, is recorded in the result's `errors` and
    does not stop the others.

    Args:
        run_id: Defaults to an id derived from the run time.
        stages: The stages to process: conversions, refunds or both.
        stop_after: The stage and step to pause after, e.g. to inspect requests before sending.

    Raises:
        LedgerWriteError: If attempts cannot be logged. A restart logs the stored replies.
    """
    if unknown := {*stages, *(stop_after or ())[:1]} - set(STAGES):
        raise ValueError(f"unknown stages: {sorted(unknown)}")
    if options.dry_run:
        if not setup.ledger.exists():
            log.warning(
                "No ledger at %s: every event counts as unsent",
                setup.ledger.folder.path,
            )
        return DryRun(
            Backlog(setup.tables, options, DeliveryHistory.of(setup.ledger.read()))
        )

    run = SyncRun(setup, options, run_id)
    with setup.ledger.held():
        run.begin()
        for stage in (name for name in STAGES if name in stages):
            if stop_after and stop_after[0] == stage:
                run_stage(run, stage, until=Step(stop_after[1]))
                break
            run_stage(run, stage)
    return run


def catch_up(
    setup: SyncSetup, options: SyncOptions, run_times: Iterable[datetime]
) -> list[SyncRun]:
    """Backfill missed runs in order. Each reads only the fact rows loaded before its run time."""
    if options.dry_run:
        raise ValueError(
            "catching up cannot be a dry run: each run builds on the one before"
        )
    runs = []
    for run_time in sorted(run_times):
        is_loaded = col("loaded_at") < lit(run_time)
        tables = setup.tables.replace(
            trials=setup.tables.trials.filter(is_loaded),
            payments=setup.tables.payments.filter(is_loaded),
        )
        run = run_sync(
            replace(setup, tables=tables), replace(options, run_time=run_time)
        )
        run.raise_errors()
        runs.append(run)
    return runs


def settle(
    setup: SyncSetup, options: SyncOptions, run_id: str | None = None
) -> list[SyncRun]:
    """Repeat the sync until a run appends nothing, and return all runs, including the last.

    This terminates because every attempt either completes a delivery or counts towards its failure
    cap. Afterwards, every item is delivered, out of retries or held back.
    """
    if options.dry_run or options.any_platform:
        raise ValueError("a sync never settles with the option dry_run or any_platform")
    runs: list[SyncRun] = []
    while not runs or runs[-1].appends():
        next_id = f"{run_id or default_run_id(options)}-{len(runs) + 1}"
        runs.append(run_sync(setup, options, run_id=next_id))
        runs[-1].raise_errors()
        setup = replace(setup, tables=setup.tables.reopened())
    return runs
