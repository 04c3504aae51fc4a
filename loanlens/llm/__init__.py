"""Preparation of language-model training data: cleaning, deduplication, mixing, packing, archives and search.

Each operator takes a DataFrame with the columns that its docstring names and
ignores all others, whatever they are called. Texts are processed whole. A null
text counts as an empty one.
"""
