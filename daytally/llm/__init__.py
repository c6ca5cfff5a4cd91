"""Text corpus preparation for language model training: filtering, deduplication, formatting and packing.

The operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Null text is treated as
empty, and extra columns never cause conflicts, regardless of name. Nothing else in the library imports this package.
"""
