"""Prepare a text corpus for language model training: filter, deduplicate, protect and encode.

The operators take a DataFrame with `doc_id` and `text` and follow these conventions:

- Null text is treated as an empty string, but remains null in text outputs.
- A document is identified by the composite key (`doc_id`, `text`). Ids may therefore be null or
  duplicated, and rows with the same key get the same result.
- Other columns are never read. Where they are passed through, an output column overwrites any
  input column with the same name.
- Empty input produces empty output, and text is never truncated, regardless of length.
"""
