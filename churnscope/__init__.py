"""Subscription, churn and product-usage analytics as lazy Spark DataFrame operators.

Sub-packages:

- ``sources``: typed readers for the account tables and raw activity documents, the
  CSV export and a small committed-output helper for jobs that must resume.
- ``functions``: column expressions (UTC days, Sunday weeks, trigrams, email forms,
  exact decimal ratios, Student t tail).
- ``operators``: DataFrame-in, DataFrame-out analyses.
- ``plans``: runnable jobs of ``(spark, tables_dir)`` that read the tables and apply
  the operators, one per report.
- ``streaming``: Structured Streaming versions of the activity jobs.
"""

__version__ = "0.1.0"
