"""Text corpus preprocessing for language model training.

Every operator takes DataFrames and selects only the columns it needs, so extra input columns cannot
collide with its internal ones. Intermediate results are materialized in the cluster's shared directory.
Nothing else in the library imports this package.
"""
