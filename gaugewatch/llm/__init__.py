"""Prepare text corpora for language-model training: filter, deduplicate, scan, score and encode.

All operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as empty. Rows with a null id cannot be referenced and are dropped.
- ``doc_id`` identifies a document, so rows that share an id are treated as duplicates.
- Other columns are never read, regardless of name. Empty input produces empty output.
- Texts are processed whole. A task holds one size-bounded batch or a single oversized text.
- Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.

Nothing else in the library depends on this package.
"""
