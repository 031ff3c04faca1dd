"""Preparation of text corpora for language-model training, one operator per module.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies each
one to the tables of a data folder.
"""
