"""Preparation of language-model training data: cleaning, de-duplication, scoring, mixing, packing and chat rendering.

Every operator takes DataFrames and returns a DataFrame; `jobs` applies them to
the tables of a data folder. Operators read only the columns they name, so
further columns, whatever their names, do no harm.
"""
