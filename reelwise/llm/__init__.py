"""Operators that turn crawled pages and raw documents into training data for language models.

Documents have ``doc_id`` and ``text`` columns; pages have ``page_id``, ``url`` and ``html``.
``queries`` applies each operator to a directory of input tables. The rest of the library does not
depend on this package.
"""
