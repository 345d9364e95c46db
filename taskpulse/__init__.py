"""taskpulse: task-lifecycle and workforce analytics on Apache Spark.

The library turns three raw operational tables (tasks, task lifecycle events
and worker employment cycles) plus a calendar into a star schema, computes
throughput, turnaround, productivity, submission and churn metrics on it,
profiles and checks the raw inputs, and keeps the task fact current with
incremental batch and streaming loads.

Every operator is a pure function from DataFrames to a DataFrame, so plans
compose and Catalyst optimises them end to end.  Jobs that read a folder of
source tables live in :mod:`taskpulse.plans`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
