"""The command line: run the sync, archive or compact the ledger, or run a named plan."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from clickledger.delivery.live import connect
from clickledger.jobs.archive import archive_resolved_failures
from clickledger.jobs.requeue import run_requeued, get_skipped_items
from clickledger.jobs.run import SyncRun, SyncSetup
from clickledger.jobs.sync import STAGES, run_sync
from clickledger.options import DOTLESS_DOMAINS, SyncOptions
from clickledger.plans.catalog import PLANS
from clickledger.session import build_session
from clickledger.sources.folders import Folder
from clickledger.sources.ledger import Ledger
from clickledger.sources.schemas import SCHEMAS
from clickledger.sources.store import TableStore
from clickledger.sources.warehouse import Warehouse


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _add_input_arguments(
    parser: argparse.ArgumentParser, ledger_required: bool
) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--tables", metavar="FOLDER", help="holds one <name>.parquet per table"
    )
    source.add_argument(
        "--database", help="a catalog database with a table or view per table"
    )
    parser.add_argument(
        "--ledger", metavar="FOLDER", required=ledger_required, help="the ledger"
    )
    parser.add_argument(
        "--continue-history",
        action="store_true",
        help="count the table 'ledger' among the inputs as the ledger's earlier attempts",
    )


def _add_option_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("options of the run")
    group.add_argument(
        "--run-time", type=_parse_timestamp, help="the instant that stands for now"
    )
    group.add_argument("--lookback-days", type=int, help="how old an event may be")
    group.add_argument(
        "--max-retries", type=int, help="the failures after which to give up"
    )
    group.add_argument("--currency-code", help="the label on every value")
    group.add_argument("--google-customer-id", help="the Google Ads account")
    group.add_argument(
        "--action-name",
        nargs=3,
        action="append",
        default=[],
        metavar=("PLATFORM", "EVENT_TYPE", "NAME"),
        help="the action or goal for an event type, if it is not the default",
    )
    boolean_flags = {
        "--renewals": "count renewals as conversions",
        "--enhanced-conversions": "attach hashed personal data",
        "--any-platform": "send to both platforms as long as either is open",
        "--consent-granted": "declare the users' consent",
    }
    for flag, help_text in boolean_flags.items():
        group.add_argument(flag, action=argparse.BooleanOptionalAction, help=help_text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickledger", description=__doc__)
    commands = parser.add_subparsers(required=True)

    sync = commands.add_parser(
        "sync", help="deliver what is due to the real ad platforms"
    )
    sync.set_defaults(command=_handle_sync)
    _add_input_arguments(sync, ledger_required=True)
    _add_option_arguments(sync)
    sync.add_argument(
        "--runs", metavar="FOLDER", required=True, help="for requests and replies"
    )
    sync.add_argument(
        "--digest", metavar="FOLDER", help="for compact tables of the ledger"
    )
    sync.add_argument("--stages", nargs="+", choices=STAGES, default=list(STAGES))
    sync.add_argument("--send-tasks", type=int, help="the most calls in flight")
    sync.add_argument(
        "--requeued",
        action="store_true",
        help="instead, retry what outages used up and what stopped runs left unanswered",
    )
    mode = sync.add_mutually_exclusive_group()
    mode.add_argument("--dry-run", action="store_true", help="only count and preview")
    mode.add_argument(
        "--resume", metavar="RUN_ID", help="continue a run with its stored options"
    )

    archive = commands.add_parser(
        "archive", help="move settled failures out of the ledger"
    )
    archive.set_defaults(command=_handle_archive)
    _add_input_arguments(archive, ledger_required=True)
    archive.add_argument("--archive", metavar="FOLDER", required=True)
    archive.add_argument(
        "--before", type=_parse_timestamp, required=True, help="keep all later attempts"
    )

    compact = commands.add_parser(
        "compact", help="merge the ledger's appends into few files"
    )
    compact.set_defaults(command=_handle_compact)
    compact.add_argument("--ledger", metavar="FOLDER", required=True)

    plan = commands.add_parser("plan", help="run a named query, report or rehearsal")
    plan.set_defaults(command=_handle_plan)
    plan.add_argument("name", choices=PLANS, metavar="NAME")
    _add_input_arguments(plan, ledger_required=False)
    _add_option_arguments(plan)
    plan.add_argument(
        "--store", metavar="FOLDER", help="where queues, exports and models go"
    )
    plan.add_argument(
        "--first-date", type=date.fromisoformat, help="where a daily series begins"
    )
    plan.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the whole result"
    )
    plan.add_argument("--format", default="parquet", help="the format of the output")
    plan.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="how many to print"
    )

    commands.add_parser("plans", help="list the named plans").set_defaults(
        command=_handle_list_plans
    )
    return parser


def _build_sync_options(
    arguments: argparse.Namespace, defaults: SyncOptions
) -> SyncOptions:
    cli_values = {
        option.name: getattr(arguments, option.name, None)
        for option in fields(SyncOptions)
    }
    action_names = {
        platform: dict(by_type) for platform, by_type in defaults.action_names.items()
    }
    for platform, event_type, name in arguments.action_name:
        action_names.setdefault(platform, {})[event_type] = name
    overrides = {name: value for name, value in cli_values.items() if value is not None}
    return replace(defaults, action_names=action_names, **overrides)


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _load_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    if arguments.tables:
        return Warehouse.from_folder(spark, arguments.tables)
    return Warehouse.from_catalog(
        spark, {name: f"{arguments.database}.{name}" for name in SCHEMAS}
    )


def _ledger(
    spark: SparkSession, tables: Warehouse, arguments: argparse.Namespace
) -> Ledger:
    history = tables.ledger if arguments.continue_history else None
    return Ledger(Folder(spark, arguments.ledger), history)


def _open_existing_ledger(
    spark: SparkSession, tables: Warehouse, arguments: argparse.Namespace
) -> Ledger:
    ledger = _ledger(spark, tables, arguments)
    if not ledger.exists():
        raise ValueError(f"there is no ledger at {arguments.ledger}")
    return ledger


def _show_table(title: str, df: DataFrame) -> None:
    print(title)
    df.show(40, truncate=60)


def _handle_sync(arguments: argparse.Namespace) -> int:
    spark = _get_spark_session()
    tables = _load_warehouse(spark, arguments)
    setup = SyncSetup(
        tables,
        _ledger(spark, tables, arguments),
        Folder(spark, arguments.runs),
        send_tasks=arguments.send_tasks,
        digest=Folder(spark, arguments.digest) if arguments.digest else None,
    )
    if arguments.resume:
        options = _build_sync_options(
            arguments, SyncRun.stored(setup, arguments.resume).options
        )
    else:
        options = _build_sync_options(arguments, SyncOptions(datetime.now(UTC)))

    if options.dry_run:
        if arguments.requeued:
            raise ValueError(
                "see the plans outage_requeue and unanswered_uploads for the queues"
            )
        dry_run = run_sync(setup, options)
        _show_table("Due now:", dry_run.summary().orderBy("family"))
        _show_table(
            "First in line:",
            dry_run.preview().orderBy("family", "platform", "preview_rank"),
        )
        return 0

    sender, catalog = connect(spark, options.google_customer_id)
    setup = replace(setup, tables=tables.replace(action_catalog=catalog), sender=sender)
    if arguments.requeued:
        run = run_requeued(setup, options, run_id=arguments.resume)
        _show_table("Skipped at the failure cap:", get_skipped_items(run))
    else:
        run = run_sync(setup, options, run_id=arguments.resume, stages=arguments.stages)
    _show_table(f"Run {run.run_id}:", run.summary())
    _show_table("By family:", run.report().orderBy("family", "platform"))
    report_store = TableStore(run.folder / "reports")
    _show_table(
        "Rejected:",
        report_store.publish("rejected", run.rejections(), file_format="json"),
    )
    print(f"All rejected events are listed in {report_store.location('rejected').path}")
    if (held_back := run.held_back()) is not None:
        _show_table(
            "Held back:", held_back.groupBy("kind", "conversion_action").count()
        )
    return 1 if run.errors else 0


def _handle_archive(arguments: argparse.Namespace) -> int:
    spark = _get_spark_session()
    ledger = _open_existing_ledger(spark, _load_warehouse(spark, arguments), arguments)
    archive = Ledger(Folder(spark, arguments.archive))
    archived_count = archive_resolved_failures(ledger, archive, arguments.before)
    print(f"Archived {archived_count} attempts.")
    _print_unused_folders(ledger)
    return 0


def _handle_compact(arguments: argparse.Namespace) -> int:
    ledger = Ledger(Folder(_get_spark_session(), arguments.ledger))
    if not ledger.exists():
        raise ValueError(f"there is no ledger at {arguments.ledger}")
    ledger.compact()
    _print_unused_folders(ledger)
    return 0


def _print_unused_folders(ledger: Ledger) -> None:
    for folder in ledger.unused_folders():
        print(f"No longer needed: {folder.path}")


def _handle_plan(arguments: argparse.Namespace) -> int:
    spark = _get_spark_session()
    plan = PLANS[arguments.name]
    tables = _load_warehouse(spark, arguments)
    if arguments.ledger:
        tables = tables.replace(
            ledger=_open_existing_ledger(spark, tables, arguments).read()
        )
    parameters = inspect.signature(plan).parameters
    plan_kwargs = {}
    if "options" in parameters:
        defaults = replace(
            parameters["options"].default,
            run_time=datetime.now(UTC),
            google_customer_id="",
            dotless_domains=DOTLESS_DOMAINS,
        )
        plan_kwargs["options"] = _build_sync_options(arguments, defaults)
    if "first_date" in parameters:
        plan_kwargs["first_date"] = (
            arguments.first_date or plan_kwargs["options"].window_start.date()
        )
    if arguments.store:
        if "store" not in parameters:
            raise ValueError(
                f"{arguments.name} publishes nothing, so it takes no --store"
            )
        plan_kwargs["store"] = arguments.store
    result = plan(spark, tables, **plan_kwargs)
    if arguments.output:
        result.write.save(arguments.output, arguments.format)
    else:
        result.show(arguments.show, truncate=60)
    return 0


def _handle_list_plans(_: argparse.Namespace) -> int:
    for name, plan in PLANS.items():
        print(f"{name:33}{inspect.getdoc(plan).splitlines()[0]}")
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Failed stages are errors; rejected items are not."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickledger").setLevel(logging.INFO)
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        return arguments.command(arguments)
    except ValueError as error:
        parser.error(str(error))
