"""Graph algorithms on the travel network, implemented as iterative joins and aggregations.

A graph is a table of nodes with a ``node`` column and a table of links with ``source``, ``target``
and often ``weight``. Messages are partially aggregated before the shuffle, so a hub's links are never
collected in a single task. Each iteration's state is checkpointed to the shared folder, so losing an
executor costs at most one iteration. Loops run until convergence.
"""
