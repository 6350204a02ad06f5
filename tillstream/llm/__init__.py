"""LLM training data preparation: extraction, filtering, deduplication, tokenization and sharding.

Operators take a DataFrame of documents with an integer `doc_id` column and a `text` column. Nothing
else in the library depends on this package.
"""
