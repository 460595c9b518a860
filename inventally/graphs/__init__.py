"""Graph algorithms over an edge table with non-null ``source`` and ``target`` columns.

Intermediate results are materialized to shared storage to truncate lineage, so losing an executor only
recomputes the current step. No step requires all of a node's edges in a single task.
"""
