"""starload: validated, incremental batch loading and hiring reports on Spark.

The package turns staged CSV drops into a batch-tracked star schema
(departments, jobs, hired_employees) and answers reports over the committed
rows. Every step is a DataFrame plan, so the same code runs on a laptop and on
a cluster.
"""

__all__ = ["specs", "tables", "store"]
