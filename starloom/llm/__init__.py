"""Operators for preparing text corpora: filtering, de-duplication, mixing and packing.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the tables of an input folder. Nothing else in the library imports this
subpackage.
"""
