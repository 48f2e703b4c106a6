"""tillflow: a PySpark batch and streaming engine for marketplace sales reporting.

Raw sales-report order lines land as CSV batches; the library lands them in a
bronze table, cleans and types them into silver, publishes a gold star schema,
and answers sales, shipping, stock and data-quality questions with DataFrame
plans that Catalyst can optimise.  Every public query takes a ``SparkSession``
and a folder of input tables and returns a lazy ``DataFrame``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
