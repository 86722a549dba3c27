"""Text corpus preparation for language-model training: filtering, deduplication, search, encoding and storage.

Nothing else in the library imports this subpackage. Unless stated otherwise, `docs` is a DataFrame with at least
`doc_id` and `text` columns, and null text is treated as an empty string.
"""
