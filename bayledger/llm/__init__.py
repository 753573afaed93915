"""Text preprocessing for language-model training: filtering, deduplication, formatting and packing.

Unless a module says otherwise, input documents are a DataFrame with an integer ``doc_id`` column
and a ``text`` column. Other columns are ignored, regardless of their names. Nothing else in the
library depends on this subpackage.
"""
