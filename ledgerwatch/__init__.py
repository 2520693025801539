"""Monitor public budget allocations across many creditors with Spark.

Builds keyed snapshots from budget API responses and spreadsheets, diffs snapshots between runs,
traces commitments to their payables, and summarizes new changes in digests.
"""

__version__ = "0.1.0"
