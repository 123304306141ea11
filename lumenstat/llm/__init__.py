"""Operators that prepare text for training language models.

Each module is one operator on DataFrames: ``quality``, ``topk``, ``lm_score``, ``secrets``,
``pii``, ``mixing``, ``near_dup``, ``url_rules``, ``packing`` and ``fixity``. The functions in
``jobs`` apply them, with production parameters, to a folder of Parquet tables.
"""
