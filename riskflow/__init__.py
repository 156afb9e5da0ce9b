"""riskflow: early-warning risk scoring on Spark.

Turns entity tables and timestamped clinical events into cohorts, horizon labels and
observation-window features; profiles, splits and preprocesses the resulting matrix;
evaluates and explains classifiers; and scores batches and streams while monitoring drift.
All work runs as Spark DataFrame / SQL / Structured Streaming jobs.
"""

__version__ = "0.1.0"
