"""ledgerspark: a retail-bank data platform expressed as Spark DataFrame jobs.

The package cleans landed account, loan, deposit and transfer feeds into a
curated zone, reshapes them into a typed warehouse, applies captured loan
changes, posts transfers and balances, checks data quality, answers the
bank's business reports, analyses API logs, trains fraud and credit models
with MLlib and scores transfers as they arrive with Structured Streaming.

Every operator is a function from DataFrames to DataFrames; only the modules
under ``sources`` and ``streaming`` and the ``*_job`` entry points touch
storage.
"""

__version__ = "0.1.0"
