"""Operators that turn raw documents into training data for language models.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``; the HTML extractor takes ``page_id``,
``url`` and ``html``. A word is a sequence of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. When an operator passes input columns through, its output columns overwrite any of the same name.

``support`` contains shared Spark utilities, ``structures`` contains the data structures built inside tasks,
and ``jobs`` runs each operator on a data directory.
"""
