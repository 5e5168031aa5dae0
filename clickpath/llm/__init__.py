"""Preparing text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames,
and the job that applies it to a folder of tables.
"""
