"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. All operators follow these conventions:

* Null text is treated as an empty string, and input text is never truncated.
* Unused columns are passed through unchanged, regardless of name. An input column with the same
  name as one of the operator's output columns is overwritten.
* Operators that compare documents identify them by ``doc_id`` and text. Rows that match on both are
  the same document and get the same result. *Earlier* means a smaller ``doc_id``; null IDs sort
  last, and different texts with the same ID are ordered by their hash.
* Empty input produces an empty result with the usual schema.
"""
