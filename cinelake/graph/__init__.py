"""Algorithms on the co-star graph, in which an edge connects two actors who share a title.

The algorithms iterate over joins and partial aggregations, so no task holds all of a hub's
neighbours. Iterations are checkpointed to shared storage, so losing an executor requires
recomputing only the work since the last checkpoint.
"""
