"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame of documents with ``doc_id`` (an integer) and ``text``. Unless documented otherwise:

- null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD;
- text is never truncated, regardless of length;
- ``doc_id`` may be null or duplicated, and each input row produces its own output row;
- other columns are ignored regardless of their names, and filters pass them through unchanged;
- empty input produces an empty result.
"""
