"""zonewise: origin-destination trip analytics on Spark.

The package turns raw taxi-trip records and a zone lookup into monthly route
graphs, pickup leaderboards, time-of-day demand, top-trip lists, chord-chart
matrices, k-means trip segments and streaming counters. Every operator is a
function from DataFrames to a DataFrame; the jobs in ``zonewise.plans`` and
``zonewise.streaming`` wire them to tables on disk.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
