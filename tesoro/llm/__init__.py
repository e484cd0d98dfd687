"""Preparing text corpora for language-model training: cleaning, scanning, deduplication, tokens, packing, shards."""
