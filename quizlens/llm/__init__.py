"""Preparing text corpora for language-model training: one module per operator.

Every operator takes and returns DataFrames, reads whole texts and accepts nulls in any
column.  ``queries`` applies each of them to the tables of a corpus folder.
"""
