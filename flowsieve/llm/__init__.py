"""Prepare text corpora for training language models: filter, deduplicate, score, mix and pack.

Operators take a DataFrame of documents with a bigint `doc_id` and a string `text`. They read only
the columns they specify, so extra columns can have any name. Null text is treated as empty, text
is never truncated, and empty input produces empty output.
"""
