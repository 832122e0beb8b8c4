"""Operators that prepare a text corpus for training language models.

They take DataFrames with an integer ``doc_id`` and a ``text`` column, and read other columns only when
explicitly named, so extra columns never cause name collisions. Null text is treated as an empty string,
texts are never truncated, and empty input produces an empty result.

Row-level operators return one row per input row. Operators that compare documents require ids,
and deduplicate their input with ``frames.deduplicate_by_id``.
"""
