"""Corpus preparation for language model training: filtering, deduplication, mixing and encoding.

Documents are rows with an integer `doc_id` and a `text` column. Each operator reads only the
columns it specifies, so additional columns can have any name.
"""
