"""Preparing text for language models: filtering, deduplication, tokens and packing.

Operators take and return DataFrames and read the columns named in their
docstrings; other columns never influence a result. ``harvestline.llm.jobs``
applies them to the tables of a folder.
"""
