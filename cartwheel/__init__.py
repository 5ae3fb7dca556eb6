"""cartwheel: a retail data warehouse built from Spark DataFrame jobs.

Feed cuts of an online shop are loaded into normalised operational tables and a
dimensional warehouse as they are delivered (``plans.pipeline``, ``plans.history``);
business reports read either layer (``plans.reports``, ``plans.analytics``), and
data-quality jobs check the feeds (``plans.quality``).
"""

__all__ = ["session"]
