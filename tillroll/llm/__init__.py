"""Preparing text corpora for language-model training: near-duplicates, filters, extraction, scoring, packing.

Every operator takes and returns DataFrames.  Per-document work runs in Arrow
batches inside the tasks; whatever meets rows of other documents (groups of
copies, votes, counts) goes through Spark's own shuffles.
"""
