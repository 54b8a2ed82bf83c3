"""Preparing text for training language models.

Each module holds one operator that works on DataFrames of any size;
:mod:`memberlens.llm.queries` applies them to the tables of a data folder.
Nothing else in the library imports this subpackage.
"""
