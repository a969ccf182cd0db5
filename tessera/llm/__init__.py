"""Preparation of training corpora: filtering, deduplication, mixing, packing, search.

Every operator takes DataFrames and returns a DataFrame; ``jobs`` holds one
runnable function of (session, warehouse folder) for each.
"""
