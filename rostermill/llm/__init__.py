"""Preparation of text corpora for language-model training.

One module per operation. Each takes and returns DataFrames; the runnable
queries over a folder of tables are in :mod:`rostermill.llm.queries`.
"""
