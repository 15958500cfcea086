"""Preparing text corpora for language-model training: extraction, scoring, de-duplication, mixing, output.

Nothing outside this package imports it.
"""
