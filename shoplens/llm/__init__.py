"""Preparing large text corpora for language models: filters, deduplication, tokens, scores."""
