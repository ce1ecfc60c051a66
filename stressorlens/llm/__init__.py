"""Corpus preparation for language-model training: filters, dedup, mixing, packing and search.

Every module holds one operator with its own interface; ``queries`` applies
them with production settings to whole tables.
"""
