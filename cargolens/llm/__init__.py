"""Operators that prepare text corpora for training language models.

Each module holds one operator over `documents` (doc_id, text, lang, source,
n_chars) or `pages` (page_id, url, html), and the job that applies it to a
data folder. Nothing else in the library imports this subpackage.
"""
