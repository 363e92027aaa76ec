"""pagepulse: web-traffic analytics on Spark.

Turns raw web-server access logs, user-action logs and broker records into
tables: page-view counts and leaderboards (whole history, per landing batch,
per sliding window, running), registration counts in sliding windows, data
quality reports and consumer-offset bookkeeping.  Every job is a composition
of DataFrame and Structured Streaming operations, so the same code serves
stored history and live streams.
"""

__version__ = "0.1.0"
