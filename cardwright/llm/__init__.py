"""Preparing text, page and embedding corpora for model training."""
