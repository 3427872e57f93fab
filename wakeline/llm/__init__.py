"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames and selects the columns it needs
first, so further columns of the input, whatever their names, never matter.
"""
