"""Operators that prepare a text corpus for language-model training.

Per-document operators append their result columns to the input DataFrame, so callers can filter on them
without a join. An input column with the same name as a result column is overwritten; all others pass through
unchanged. All operators treat null text as an empty string.
"""
