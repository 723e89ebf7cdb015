"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames to a DataFrame, and a
``run_<name>(spark, folder)`` wrapper that reads its table under ``folder`` and
applies it with production parameters.
"""
