"""Operators that prepare a text corpus for training a language model.

Text operators take a DataFrame with ``doc_id`` and ``text``; vector operators take one with
``vec_id`` and ``embedding``. ``queries`` applies each of them to a directory of corpus tables.

All operators process documents without truncation and return an empty result for empty input.
Unused columns are ignored or passed through, regardless of name. Each operator's docstring
describes how it handles nulls, ties and duplicate rows.
"""
