"""Operators that prepare large text corpora for language-model training.

Each module holds one operator with a general interface (texts, spans, token bytes, files)
and the job that applies it to the ``documents`` table of a data folder.
"""
