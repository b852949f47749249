"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame of documents with an integer ``doc_id`` and a string ``text``, and follow these conventions:

* Null text is treated as an empty string, text is never truncated, and an empty DataFrame produces an
  empty result.
* Row-level operators (tokenization, scoring, PII detection) append their columns to every input row, including
  duplicates. An output column replaces any input column with the same name.
* Operators that compare documents read only the id and the content, and return one row per id. Rows with a null
  id are dropped, and rows that share an id are deduplicated by keeping the maximum content value.
"""
