"""Operators that turn raw pages and documents into training data for language models.

The rest of the library does not depend on this package. Its operators share these conventions:

- A document table has an integer ``doc_id`` and a ``text``. Null text is treated as empty, and texts are read in full.
- Other columns pass through unless stated otherwise. An output column replaces any input column of the same name.
- When selecting by smallest id, null ids sort last and ties are broken by content.
"""
