"""Fleet-utilization analytics for aircraft position data on Apache Spark.

``fleetscope.plans`` holds the jobs, each a function ``(spark, root)`` that
reads its tables from ``root``; ``fleetscope.operators`` the DataFrame
operators they are built from; ``fleetscope.streaming`` the continuous
ingest and live reports.
"""
