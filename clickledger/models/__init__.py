"""Conversion scoring models, trained on historical data and applied to later events."""
