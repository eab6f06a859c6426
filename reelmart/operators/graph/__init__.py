"""Graph algorithms over memberships: rows of non-null `member` and `group`. Members who share a group are adjacent.

The algorithms are iterative. They checkpoint each iteration to the shared scratch folder, so losing an executor
recomputes at most one iteration, and they run until convergence rather than for a fixed number of iterations.
"""
