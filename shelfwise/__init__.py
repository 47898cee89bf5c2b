"""shelfwise: rating analytics, export-feed ingestion and Naive Bayes text
classification as Spark DataFrame jobs.

Every operator is a function from DataFrames to DataFrames built on Spark's
own relational operators, so Catalyst prunes columns, pushes filters to the
Parquet scan and picks join strategies, and AQE re-plans shuffles at run time.
"""

__version__ = "0.1.0"
