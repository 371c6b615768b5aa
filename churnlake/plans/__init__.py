"""Whole queries and jobs.

Each public function here takes ``(spark, folder)`` - the folder holding the source
tables as ``<name>.parquet`` - plus keyword parameters, and returns a DataFrame.
Functions whose job is to build a table write it under a :class:`~churnlake.sources.lake.Lake`
(a fresh run folder under the cluster's shared checkpoint folder unless one is given),
register it in the catalog and return the table as read back.
"""
