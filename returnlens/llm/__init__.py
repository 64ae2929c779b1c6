"""Text preprocessing for language model training: filtering, deduplication, search, mixing and encoding.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Operators that add columns overwrite any
input columns with the same name and pass all others through unchanged. Empty input produces empty
output.

The rest of ``returnlens`` does not depend on this package.
"""
