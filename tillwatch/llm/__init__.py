"""Text preprocessing for language model training: filtering, deduplication, redaction, scoring and encoding.

Operators take a DataFrame with a ``text`` column and return all its rows with result columns added. Other columns
pass through unchanged, unless a result column with the same name overwrites them.
"""
