"""Operators that turn a raw text corpus into training data for language models.

Extraction, filtering, deduplication, decontamination, mixing and formatting of
documents, pages and conversations.  Each operator takes and returns DataFrames;
``bidforge.llm.queries`` applies them to a folder of source tables.
"""
