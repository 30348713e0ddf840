"""Preparing text for language-model training: cleaning, deduplicating, mixing, packing and sharding documents.

Each module holds one operator on DataFrames; :mod:`sitelabels.llm.jobs`
applies them to whole tables read from a folder.
"""
