"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

A job reads the tables it needs with declared schemas, composes operators
from ``helpwise.operators`` and returns a DataFrame.  Jobs that produce
tables also write them under the session's checkpoint folder.  Where SQL can
state a job's result, the module keeps a DuckDB query for it, used by the
tests as an independent check.
"""
