"""Operators that prepare text corpora for training language models: scoring,
deduplication, decontamination, sharding, packing, search and archives."""
