"""feedflow: date-keyed JSON feeds turned into typed tables and analysed with Spark.

Packages: ``functions`` (column expressions), ``operators`` (DataFrame operators),
``sources`` (tables, sinks, the store, the feed-service source), ``plans`` (jobs taking
a session and a tables folder), ``streaming`` (Structured Streaming jobs).
"""
