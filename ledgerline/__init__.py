"""ledgerline: payment-transaction analytics on Spark.

Raw broker messages are landed as text (Bronze), parsed, deduplicated and
cleansed into a typed table (Silver), checked by a quality gate, and
aggregated into per-user spending reports (Gold). Every step is a
DataFrame or Structured Streaming function built from Spark's own
expressions, so Catalyst plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
