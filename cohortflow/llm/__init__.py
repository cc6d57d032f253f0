"""Operators that turn a crawled text corpus into training data.

Each module holds one operator with a general interface; ``jobs`` holds the
jobs that run them over a folder of tables.
"""
