"""Upload offline conversions to ad platforms with Spark, recording every attempt in a ledger."""

from clickledger.delivery.sender import Reply, Request, Sender
from clickledger.jobs.requeue import run_requeued
from clickledger.jobs.run import Step, SyncRun, SyncSetup
from clickledger.jobs.sync import DryRun, catch_up, run_sync, settle
from clickledger.options import SyncOptions
from clickledger.session import build_session
from clickledger.sources.folders import Folder
from clickledger.sources.ledger import Ledger, LedgerWriteError
from clickledger.sources.warehouse import SchemaError, Warehouse

__all__ = [
    "DryRun",
    "Folder",
    "Ledger",
    "LedgerWriteError",
    "Reply",
    "Request",
    "SchemaError",
    "Sender",
    "Step",
    "SyncOptions",
    "SyncRun",
    "SyncSetup",
    "Warehouse",
    "build_session",
    "catch_up",
    "run_requeued",
    "run_sync",
    "settle",
]
