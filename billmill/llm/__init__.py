"""Operators that turn raw documents and web pages into training data for language models.

The rest of the library does not depend on this package. :mod:`billmill.llm.queries` applies each
operator to a directory of tables.
"""
