"""Operators that prepare documents for training language models.

Every operator takes a DataFrame with ``doc_id`` and ``text`` and selects just
the columns it needs, so further columns of any name do no harm. Common rules,
unless an operator says otherwise: a null text counts as empty, rows with a
null ``doc_id`` sort after all others, and repeated rows are each answered.
"""
