"""Preparation of text corpora for training language models: filters, deduplication, tokens, packing.

The operators take and return DataFrames.  Their per-task code works on whole Arrow
batches, cut to slices of a few megabytes of text so that memory stays bounded.
"""
