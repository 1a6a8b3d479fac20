"""clientele: customer analytics on Spark.

Cleans messy customer exports, resolves duplicate records into golden
person records, and combines them with purchase facts into RFM segments,
health and churn scores, purchase patterns and cohort retention, together
with data-quality checks, audited loads, incremental and streaming jobs and
summary reports.

Every operator is a function from DataFrames to a DataFrame built from
native Spark expressions, so Catalyst plans the work and it scales with the
cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
