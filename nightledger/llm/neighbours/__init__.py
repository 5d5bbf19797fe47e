"""Approximate nearest neighbour search by inner product, using multiprobe p-stable LSH.

A few initial probes of one table give a lower bound on the score of a query's k-th neighbour. Every
table is then probed, most likely bucket first, until such a neighbour is found with the target
probability (``probing``). Candidates are scored exactly and merged (``reranking``). The amount read
thus adapts to query difficulty, and recall is independent of the data's size and distribution.
"""

from nightledger.llm.neighbours.index import NeighbourIndex

__all__ = ["NeighbourIndex"]
