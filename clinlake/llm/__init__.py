"""Corpus preparation for language-model training: filters, deduplication, tokens.

Each module holds one operator as DataFrame functions; ``queries`` applies them
to the tables of a corpus folder.
"""
