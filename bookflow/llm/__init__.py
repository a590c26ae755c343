"""Operators that prepare text for language-model training.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the tables of a data folder.

Operators keep the other columns of their input. A column that is named like a result
is replaced by it. Names that end in an underscore serve intermediate results; input
columns with such names may be missing from the output.
"""
