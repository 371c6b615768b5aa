"""Customer-churn data lake on Apache Spark.

Lands banking CSV deliveries into date-partitioned Parquet, types them, builds a
customer-360 view plus a star schema, and reports on abandoned (60+ idle days)
and reactivated customers.  Everything is expressed with the DataFrame, Spark SQL
and Structured Streaming APIs so that Catalyst plans the work.

Sub-packages:

* ``functions`` - column expressions (parsing, lifecycle arithmetic, text cleanup).
* ``sources``   - readers and writers: raw tables, landing CSV, arrival events, the lake layout.
* ``operators`` - DataFrame -> DataFrame building blocks (typing, master merge, activity, star).
* ``plans``     - whole queries and jobs over a folder of source tables.
* ``streaming`` - Structured Streaming versions of ingestion and monitoring.
"""

DEFAULT_AS_OF = "2024-12-15"
