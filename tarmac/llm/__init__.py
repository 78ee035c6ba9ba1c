"""Operators that prepare text for language-model training.

Each module holds one operator with its own interface, and the thin job that
applies it to the tables of a data folder. Nothing outside this package
imports it.
"""
