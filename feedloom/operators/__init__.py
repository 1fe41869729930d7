"""DataFrame operators: change detection, cleaning, checking, ids, profiles and audits.

Every operator takes and returns DataFrames and does no I/O of its own, so batch
jobs and streaming micro-batches share them.
"""
