"""Operators that prepare text for language-model training.

Each module holds one operator as plain functions from DataFrame to DataFrame;
``queries`` applies them to stored tables. Nothing else in the library imports
this package.
"""
