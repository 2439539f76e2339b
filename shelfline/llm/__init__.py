"""Operators that turn a raw text corpus into training data for language models.

They cover filtering, deduplication, scoring, formatting and packing. Documents are rows with an integer ``doc_id``
and a ``text`` column. Each operator reads only the columns it references, so other columns can have any name.
Nothing else in the library depends on this subpackage.
"""
