"""Runnable jobs: read tables, apply operators, write results.

Every job is a function of ``(spark, source, ...)`` that returns a DataFrame. ``source`` is the
folder containing the input tables. Jobs that write output also take a ``target`` folder; if it is
omitted, they write to a scratch folder that exists for the lifetime of the Spark application.
"""
