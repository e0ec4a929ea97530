"""Operators that turn crawled text into training data for language models."""

from clickledger.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
