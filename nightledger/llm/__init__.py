"""Operators that prepare text corpora and embeddings for training language models.

The rest of the library does not depend on this package. Unless documented otherwise, an operator
returns its input rows with columns added. Added columns overwrite input columns of the same name,
and all other columns pass through regardless of name.
"""
