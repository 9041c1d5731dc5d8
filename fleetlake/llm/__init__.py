"""Preparation of language-model training data: filtering, de-duplication, formatting and packing.

Every module holds one operator that takes and returns DataFrames; ``jobs``
applies each of them to the tables of one folder. Operators read the columns
they name, ignore all others, and treat a NULL text as an empty one.
"""
