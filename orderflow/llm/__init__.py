"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames; :mod:`orderflow.llm.queries`
applies them to the tables of a folder.
"""
