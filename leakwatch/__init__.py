"""leakwatch: marketplace revenue-assurance jobs on Spark.

Transactions are checked against commission and discount rules in exact
decimal arithmetic; the resulting findings feed a daily summary, a
round-robin recovery queue, notification outboxes and a set of financial
and data-quality reports. Every operator is a DataFrame -> DataFrame
function, shared by the batch jobs in ``leakwatch.plans`` and the
Structured Streaming jobs in ``leakwatch.streaming``.
"""

__version__ = "0.1.0"
