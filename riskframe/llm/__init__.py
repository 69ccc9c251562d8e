"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they handle edge cases as follows:

- NULL text is treated as an empty string. Text is never truncated.
- Each input row produces one output row, including duplicate rows and rows with NULL ids.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored, regardless of their names.
"""
