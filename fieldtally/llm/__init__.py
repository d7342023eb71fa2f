"""Preparing text corpora for language-model training: filtering, deduplication, tokenising and sharding.

The operators take a DataFrame with a ``text`` column and follow these rules unless documented otherwise:

* Each input row produces one output row. Duplicates are preserved, and empty input produces empty output.
* Null text is treated as an empty string. Nulls in other columns pass through.
* Documents are never truncated or split. A task holds a few megabytes of text, or one larger document.
* Results are added as columns and replace input columns of the same name. Other columns are unchanged.
"""
