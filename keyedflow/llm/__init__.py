"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames and the query that applies it to a
folder of tables: URL filters, byte-level BPE, document fingerprints, line,
exact and near-duplicate removal, main-text extraction, toxicity scores, and
two ways of packing documents into fixed-length sequences.
"""
