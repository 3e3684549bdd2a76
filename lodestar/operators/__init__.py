"""DataFrame operators: retail popularity, word statistics, distances,
farthest-first traversal, weighted coresets, the greedy weighted cover and
radius joins."""
