"""Preparing text corpora for language models: cleaning, de-duplication, mixing, encoding."""
