"""DataFrame transformations.

Many accept ``by``, the names of grouping columns that split the input into independent graphs or
streams, all processed in one query plan. These columns must not contain nulls.
"""
