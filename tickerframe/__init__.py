"""tickerframe: daily market-quote analytics on Apache Spark.

Raw quote files (one text line per row), fetch runs, ticker lists and study
requests go in; typed quote tables, a per-ticker quote store, pairwise
correlations and linear-SVM backtests come out. Every operator is a function
from DataFrames to a DataFrame, so Catalyst plans each job as a whole.
"""

__version__ = "0.1.0"
