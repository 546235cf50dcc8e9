"""Operators that prepare text for training language models.

Near-duplicate detection, benchmark decontamination, sharding, toxicity,
personal data, boilerplate lines, repeated passages, web archives, embedding
near-duplicates, byte-level BPE, vector codes, sequence packing and conversation
repair.  Each module holds one operator; the
functions in ``queries`` apply them to the tables of a folder.
"""
