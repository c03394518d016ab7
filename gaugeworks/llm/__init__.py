"""Text corpus preprocessing for language model training.

Each operator is a module of DataFrame transformations. Spark handles partitioning, shuffling and
aggregation; within a task, NumPy processes Arrow batches in slices of about one megabyte.
``queries`` applies each operator to a directory of tables.

Unless documented otherwise, null text is treated as an empty string, and operators that add columns
preserve all input rows and columns, overwriting only columns that share a name with an output.
"""
