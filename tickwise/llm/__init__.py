"""Operators for preparing language-model training data.

Each module is one operator over plain DataFrames; `queries` applies them to a
folder of tables.
"""
