"""Corpus preprocessing for language-model training: scanning, filtering, deduplication, mixing and tokenization.

Unless documented otherwise, operators take a DataFrame of documents with `doc_id` and `text` columns.
"""
