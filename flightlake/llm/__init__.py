"""Preparing text for language-model training: deduplication, decontamination,
quality scoring, secret scans, page text, token counts, chat rendering and
sequence packing, each as a Spark job over a whole table.

The operators take DataFrames and the names of their id and text columns. They
read only those columns, so others never get in the way. ``queries`` applies
them to the tables of one folder.
"""
