"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. Its operators share these conventions:

* Documents have ``doc_id`` and ``text`` columns. Null text is treated as empty.
* A *word* is a run of characters other than ASCII whitespace (space, tab through carriage return).
* Texts are processed in full. A task holds a few megabytes of text at a time, or one longer text.
* An operator that adds columns preserves all input rows, including duplicates, and all input
  columns, except that a new column overwrites an existing one of the same name.
"""
