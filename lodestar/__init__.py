"""lodestar: batch and streaming analytics on Spark DataFrames.

Three families of jobs share this package:

* retail popularity: distinct buyers per product, top-h reports and
  incremental or streaming maintenance of those counts;
* word statistics: tokenizing text lines, corpus and per-document counts,
  vocabulary size and mean word length;
* outlier-tolerant k-center clustering: validated point loading, nearest
  center assignment, farthest-first traversal, weighted coresets, the greedy
  weighted cover with radius doubling, radius joins and outlier labels.

Every operator takes and returns DataFrames (or Columns) and leaves physical
planning to Catalyst; Python runs inside tasks only where a per-group kernel
needs it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
