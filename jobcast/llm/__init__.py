"""Operators that prepare text and vector corpora for language-model training.

Each module holds one operator with a general interface (column names and
parameters as arguments) and, at its end, the job that applies it to the
corpus tables under ``root`` with production settings.  Nothing else in the
library depends on this subpackage.
"""
