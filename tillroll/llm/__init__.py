"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation on a table of documents, pages or vectors.
`jobs` applies them to the tables of a folder.
"""
