"""tickstream: trade-feed analytics on Spark.

Change events of a trade collection travel to a topic, land as JSON-lines files and are
summarised per stock into a durable snapshot and a sorted price board. Every step is a
DataFrame transformation that runs the same way in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
