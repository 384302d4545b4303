"""vendorwatch: seller-quality monitoring on Apache Spark.

The library scores marketplace sellers every week from KPI snapshots, picks an
escalation step per seller, renders and queues the resulting notices, folds
open and response events into the message and notice ledgers (in batch or with
Structured Streaming) and reports engagement and follow-up state.

Every operator is a function from DataFrames to DataFrames built from Spark's
built-in column expressions, so Catalyst plans the work and it runs on the
executors.
"""

from vendorwatch.config import DEFAULT_POLICY, MessageSettings, Metric, Policy

__all__ = ["DEFAULT_POLICY", "MessageSettings", "Metric", "Policy"]
__version__ = "0.3.0"
