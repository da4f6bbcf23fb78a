"""millrace: batch and streaming data jobs for a small online shop, written for Spark.

The package turns raw shop inputs (member and order tables, message-topic records,
web access logs, uploaded visit files, game-schedule responses, landing folders of
text lines and generated number ticks) into typed tables, counts, windowed sums,
running totals and purchase-rate KPIs.

Layout:

* ``sources``   -- readers: tables, landing folders, topics, JDBC polls, HTTP fetches.
* ``functions`` -- column expressions: tokenising, JSON field access, log parsing.
* ``operators`` -- reusable DataFrame operators: windows, running totals, dedupe,
  approximate distinct counts.
* ``plans``     -- the jobs themselves; each takes a SparkSession and a folder of tables.
* ``streaming`` -- helpers that run Structured Streaming queries to completion and keep
  their state and outputs in durable tables.
* ``sinks``     -- writers: text files, topics, declared tables, merge-by-key tables.
"""

__version__ = "0.1.0"
