"""Preparing text corpora for training language models: cleaning, copies, mixing, tokens, search.

Each module holds one operator: a function from DataFrames to DataFrames with
its own parameters.  :mod:`tierflow.llm.jobs` applies the operators to whole
tables and returns compact digests of their results.
"""
