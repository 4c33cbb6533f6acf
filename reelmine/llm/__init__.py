"""Operators that prepare text corpora, web pages, chats and embeddings for model training.

Nothing else in the library depends on this package.
"""
