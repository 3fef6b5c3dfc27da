"""boxcast: pre-game basketball forecasting on Spark.

The library turns raw box scores into leak-free history features, pairs the
two sides of every game into matchup tables, splits them by time, fits and
backtests win, score and player-stat models with Spark MLlib, and returns
metrics, calibration tables, attributions and serving extracts as DataFrames.

Layout
------
``sources``    reading and writing tables
``functions``  column expressions (parsing, ratings, labels)
``operators``  reusable DataFrame operators (windows, ranking, metrics, ...)
``plans``      the named jobs built from those operators
``streaming``  incremental scoring of request streams
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
