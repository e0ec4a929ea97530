"""Warehouse readers, and storage for the ledger and other tables that jobs persist."""
