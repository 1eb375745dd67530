"""Preparing text for training language models.

Each module holds one operator that takes and returns DataFrames: quality
rules, similarity joins, decontamination, mixing, chat formatting, extraction
of text from web pages, secret scans, web-archive revisits, token counts and
compressed token files. ``queries`` applies them to a folder of tables.
"""
