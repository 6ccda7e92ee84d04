"""Operators that prepare a text corpus for training language models.

Each module holds one operator that takes and returns DataFrames;
``payweave.llm.queries`` applies them to the tables in a folder.
"""
