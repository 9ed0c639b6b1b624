"""Text corpus preprocessing for language model training.

- Cleaning: ``quality``, ``line_templates``, ``pii``.
- Deduplication: ``jaccard``, ``fingerprints``, ``substrings``.
- Tokenization: ``bpe``, ``packing``, ``token_shards``.
- Web archives: ``web_archives``.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Those that add columns
overwrite existing columns of the same name and pass all others through. ``queries`` runs each operator
over a directory of tables.
"""
