"""Exact Jaccard similarity join of documents on their word shingle sets.

Jaccard distance is a metric, so the join partitions documents by pivot, replicates those near a
region's boundary into that region, and recurses (``voronoi``, ``regions``). Pivots cannot separate
equidistant documents, such as unrelated texts, so the recursion starts from groups that are
guaranteed to have no matching pairs between them (``families``).
"""

from nightledger.llm.jaccard.join import drop_near_copies, jaccard_join

__all__ = ["drop_near_copies", "jaccard_join"]
