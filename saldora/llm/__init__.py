"""Training data preparation for language models.

Cleaning: ``main_text``, ``quality``. Deduplication: ``near_duplicates``, ``substrings``.
Assembly: ``mixing``, ``chat``, ``packing``, ``sharding``. Search: ``multi_index``, ``pivot_index``.

IDs are integers, and texts of any length are processed without truncation. The rest of the library
does not depend on this package.
"""
