"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Per-document operators (``quality``, ``pii``, ``decontamination``) preserve all input columns and add their own,
overwriting any with the same name. The other operators read only the columns they specify.
"""
