"""Preparation of text corpora for language-model training: filters, duplicate search, tokens and packing.

Nothing else in the package imports this subpackage.
"""
