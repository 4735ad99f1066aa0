"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Document operators take a DataFrame with an
integer ``doc_id`` and a string ``text``. Unless documented otherwise, null text is treated as empty,
an empty input produces an empty result, and other columns pass through, except that an output column
overwrites an input column of the same name.
"""
