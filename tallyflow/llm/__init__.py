"""Preparing text corpora for language-model training: scoring, near-duplicate
removal, decontamination, mixing, sharding, token counting and token files."""
