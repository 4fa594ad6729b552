"""Preparing document collections as language-model training data.

One module per operation; ``jobs`` applies each of them to the tables of a
folder.  Every operator takes and returns DataFrames and keeps its working
tables in the shared folder named by ``spark.checkpoint.dir``.
"""
