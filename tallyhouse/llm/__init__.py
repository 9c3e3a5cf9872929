"""Text corpus preprocessing for language-model training: filtering, deduplication, scans, scoring and packing.

Every operator takes a DataFrame with the columns `doc_id` (an integer) and `text`. Null text is treated as empty,
empty input produces empty output, and other columns are never read, regardless of their names.
"""
