"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame of *documents* with an integer ``doc_id`` and a string ``text``, and follows these rules:

* Null text is treated as an empty string. Text is never truncated.
* Every row is a separate document, including duplicate rows and rows with a null ``doc_id``.
* An output column overwrites an input column of the same name. Extra input columns do not affect the result.
* Empty input produces an empty DataFrame with the usual output schema.
"""
