"""Preparing text corpora for language-model training.

Every operator is a function of DataFrames. Each module states what it
returns for null, empty and repeated input in its docstring; the functions of
``(spark, tables_dir)`` at the end of a module apply the operator to the
``documents`` (or ``embeddings``) table of a folder.
"""
