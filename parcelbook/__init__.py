"""parcelbook: a courier-settlement warehouse on Spark.

Raw JSON feeds of couriers and deliveries are landed without duplicates,
normalised into a star schema (four dimensions and a delivery fact), and
settled into a monthly courier ledger with exact decimal arithmetic.

Layout:
  sources/    reading feeds, the paged API and relational databases
  functions/  column expressions: JSON fields, money, tariff, calendar
  operators/  DataFrame -> DataFrame transforms (staging, dimensions,
              facts, ledger, incremental helpers, audits, reports)
  plans/      jobs that write tables and cursors (batch warehouse runs)
  streaming/  Structured Streaming runners of the same transforms
  jobs.py     one function per named job, taking (spark, tables_dir)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
