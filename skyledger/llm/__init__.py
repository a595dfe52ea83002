"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Unless documented otherwise, each operator:

- reads the columns ``doc_id`` (an integer) and ``text``, and never truncates the text;
- treats null text as an empty string, and returns an empty result with the usual schema for empty input;
- returns one row per input row, so duplicate rows are preserved and get identical results;
- passes other columns through without reading them, but overwrites any that share a name with an output column.
"""
