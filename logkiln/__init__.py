"""logkiln: device-log analytics on Spark.

Parse logcat text into typed tables, profile it, extract key/value pairs and
text features, train and apply a level classifier, and flag bursts in log
volume. Every operator is a DataFrame -> DataFrame function built from Spark's
own expressions, so Catalyst can prune, push down and pipeline it.
"""

__version__ = "0.3.0"
