"""Prepare text corpora for language model training: filter, deduplicate, tokenize and pack.

Operators take and return DataFrames. ``jobs`` applies them to the tables in a data directory.
"""

from shelfcast.session import register_pickle_by_value

register_pickle_by_value(__name__)
