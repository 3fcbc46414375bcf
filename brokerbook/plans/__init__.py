"""Named queries: functions that take a SparkSession and a folder of input tables and return one DataFrame.

A query that wraps a job runs it against a new scratch warehouse and returns the job's stored output.
If a query can be expressed in SQL, a ``.sql`` file of the same name is in the same package, and the tests
assert that both produce the same result.
"""
