"""Operators that prepare large text corpora and their vectors for model training.

Nothing else in the package imports this subpackage. Each module holds one
operator with its query over a table folder; `corpus_pipeline.py` at the top of
the repository chains five of them.
"""
