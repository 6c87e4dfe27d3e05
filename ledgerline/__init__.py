"""Batch and streaming report jobs for sales, order and API-log data on Spark.

Operators are plain ``DataFrame -> DataFrame`` functions built from Spark's
built-in expressions, so every job runs unchanged from a laptop to a cluster.
Jobs (``ledgerline.plans``) compose them into report sections; readers and
writers live in ``ledgerline.sources``; streaming variants in
``ledgerline.streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
