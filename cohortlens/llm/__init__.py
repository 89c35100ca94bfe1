"""Text corpus preprocessing for language-model training. Not imported by the rest of the library.

Operators take and return DataFrames and read only their documented columns. ``queries`` runs each
operator on a folder of tables.
"""
