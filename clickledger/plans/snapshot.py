"""Default options and table access helpers shared by the plans."""

from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from clickledger.delivery.stand_in import FakeSender
from clickledger.jobs.run import SyncSetup
from clickledger.operators.backlog import Backlog
from clickledger.options import DOTLESS_DOMAINS, SyncOptions
from clickledger.sources.folders import Folder, scratch_folder
from clickledger.sources.ledger import Ledger
from clickledger.sources.store import TableStore
from clickledger.sources.warehouse import Warehouse

Tables = str | Warehouse

# The defaults match a snapshot of a shop's warehouse exported on 2025-07-01, with fact data from
# 2025-03-01 onward. It uses two reserved domains in place of the email domains that ignore dots.
SNAPSHOT_OPTIONS = SyncOptions(
    run_time=datetime(2025, 7, 1, tzinfo=UTC),
    google_customer_id="1000000001",
    dotless_domains=(*DOTLESS_DOMAINS, "dotmail.example", "dotpost.example"),
)
FIRST_FULL_DAY = date(2025, 3, 2)

_SYNC_INPUTS = (
    "trials",
    "payments",
    "user_profiles",
    "attribution",
    "ledger",
    "action_catalog",
)


def open_tables(spark: SparkSession, tables: Tables) -> Warehouse:
    """Return `tables` as a `Warehouse`, opening the folder if given a path."""
    return (
        tables
        if isinstance(tables, Warehouse)
        else Warehouse.from_folder(spark, str(tables))
    )


def open_backlog(spark: SparkSession, tables: Tables, options: SyncOptions) -> Backlog:
    """Return the backlog of due deliveries, based on the ledger in `tables`."""
    return Backlog(open_tables(spark, tables).prefetched(*_SYNC_INPUTS), options)


def get_output_folder(spark: SparkSession, store: str | None) -> Folder:
    """Return a plan's output folder: `store` if given, otherwise a new scratch folder.

    A plan that writes to `store` overwrites its previous tables there.
    """
    return Folder(spark, store) if store else scratch_folder(spark, "output")


def get_output_store(spark: SparkSession, store: str | None = None) -> TableStore:
    """Return a `TableStore` backed by the folder from `get_output_folder`."""
    return TableStore(get_output_folder(spark, store))


def create_working_ledger(spark: SparkSession, warehouse: Warehouse) -> Ledger:
    """Create a scratch ledger that extends the warehouse ledger without copying or modifying it."""
    return Ledger(scratch_folder(spark, "ledger"), history=warehouse.ledger)


def create_simulated_setup(
    spark: SparkSession, tables: Tables, *, with_ledger: bool = True
) -> SyncSetup:
    """Create a sync setup with a fake sender and a scratch ledger.

    The scratch ledger extends the warehouse ledger unless `with_ledger` is false.
    """
    warehouse = open_tables(spark, tables).prefetched(*_SYNC_INPUTS)
    ledger = Ledger(
        scratch_folder(spark, "ledger"), warehouse.ledger if with_ledger else None
    )
    return SyncSetup(warehouse, ledger, scratch_folder(spark, "runs"), FakeSender())
