"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames and a thin job over the tables
of a data folder: personal data, main text of web pages, near and exact
duplicates, repeated passages, source mixing, sequence packing, secrets,
nearest neighbours and toxicity.
"""
