"""Prepare text, chats and embeddings for training language models. Nothing else in the library depends on this.

Operators expect DataFrames with the following columns; additional columns are allowed:

- documents: `doc_id` bigint and `text`, plus `lang` or `source` where the operator requires it
- vectors: `vec_id` bigint and `embedding`, a numeric array
- conversation turns: `conv_id`, `turn`, `role` and `text`

An operator that adds columns overwrites input columns of the same name and passes the rest through.
"""
