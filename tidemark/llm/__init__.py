"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame with an integer id and a text (or vector)
column, reads only the columns it names and leaves other columns alone.
``queries`` applies each operator to the tables of a lake folder.
"""
