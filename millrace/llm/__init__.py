"""Text preprocessing for language model training: filtering, deduplication and tokenisation.

Unless documented otherwise, operators take *documents*: a DataFrame with an integer ``doc_id`` and a
``text`` column. Other columns are never read, regardless of name, and the ``without_...`` functions pass
them through unchanged. Null text is treated as empty, and empty input produces an empty result.

Nothing else in the library depends on this package. Its README describes each operator.
"""
