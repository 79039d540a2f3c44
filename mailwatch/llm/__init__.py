"""Operators that prepare large text collections for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``) or ``embeddings`` table and a ready-made job over a tables folder. Operators read only
the columns they name, so further columns of any name do no harm. ``doc_id`` is the key of a
document; a null text counts as an empty one.
"""
