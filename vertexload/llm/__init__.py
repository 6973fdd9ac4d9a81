"""Preparing training text: search, tokens, duplicates, filters and archives.

Every module holds one operator on DataFrames; ``queries`` applies them to a
folder of tables. Nothing outside this subpackage imports it.
"""
