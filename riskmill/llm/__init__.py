"""Operators that turn a web crawl into training data for language models.

Nothing else in the library depends on this subpackage. Documents are rows with ``doc_id`` and
``text`` columns. Unless documented otherwise, all operators follow these rules:

- Null text is treated as an empty string. Text is never truncated.
- Rows with the same ``doc_id`` count as one document, reported once and handled identically.
- Rows with a null ``doc_id`` are excluded from reports and pass through filters unchanged.
- Extra columns, regardless of name, are ignored by reports and preserved by filters.
- Empty input produces an empty result with the usual schema.
"""
