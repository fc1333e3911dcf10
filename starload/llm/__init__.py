"""Preparing web text for language-model training: filters, duplicates, secrets, mixing.

Each module holds one operator that takes and returns DataFrames; `jobs` applies
them to a folder of Parquet tables.
"""
