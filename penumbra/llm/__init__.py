"""Operators that turn raw documents and web pages into training data for language models.

All operators follow these conventions:

* Null text is treated as an empty string, and text is processed without truncation.
* IDs may be null or duplicated. When the smallest ID is selected, nulls sort last.
* Operators that report on rows return the ID and their output columns, one row per input row.
  Operators that filter or repeat rows return the input columns unchanged. In both cases the
  input may have additional columns with any name.
* Empty input produces an empty result with the usual schema.
"""
