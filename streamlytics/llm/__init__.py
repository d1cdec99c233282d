"""Preparing text corpora for language-model training, as Spark jobs over tables.

Each module holds one operator with its own interface; ``queries`` applies them to a
folder of Parquet tables. Operators read only the columns they are told to, so tables
may carry any further columns.
"""
