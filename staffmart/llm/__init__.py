"""Operators that prepare text corpora for language-model training.

Each module holds one operator as plain functions from DataFrames to
DataFrames; ``queries`` applies them to the tables of a data folder.
"""
