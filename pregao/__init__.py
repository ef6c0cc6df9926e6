"""Spark-native toolkit for the daily quote history of a stock exchange.

It ingests the exchange's fixed-width daily quote files (plain or zipped) into
a typed, year-partitioned Parquet table, derives a security master that tracks
each instrument's ticker and name history, and answers quote queries and asset
searches, all as DataFrame jobs that run the same on a laptop or a cluster.
"""

__version__ = "0.1.0"
