"""Preparation of text corpora for language models: cleaning, deduplication, mixing, tokens, search.

Every operator takes and returns DataFrames. Ready-made jobs over a folder of tables are in
``pregao.llm.jobs``; nothing outside this subpackage depends on it.
"""
