"""File-arrival notifications as a stream into the arrival manifest.

Redelivered notifications (same ``event_id``) are dropped by Spark's streaming
de-duplication, whose state of seen ids lives in the checkpoint, so a copy arriving in a
later trigger or after a restart yields nothing.  No watermark is used: notifications
arrive out of order, and a watermark would drop late originals along with late copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlake.tables import ARRIVAL_EVENTS
from churnlake.sources import arrivals
from churnlake.sources.lake import Lake
from churnlake.streaming.common import EPOCH, read_epochs, run_to_completion, table_stream, write_epoch

MANIFEST = "manifiesto_llegadas"


def manifest_stream(spark: SparkSession, events: DataFrame, lake: Lake, root: str = "raw") -> DataFrame:
    """Run the manifest stream over ``events`` until caught up; return the manifest."""
    path = lake.path(MANIFEST)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = arrivals.route_arrivals(arrivals.admit_arrivals(arrivals.parse_arrivals(batch)), root)
        write_epoch(rows, path, epoch_id)

    unique = events.dropDuplicates(["event_id"])
    run_to_completion(unique, handle, lake.checkpoint("arrivals"))
    manifest = read_epochs(spark, path, arrivals.MANIFEST_SCHEMA)
    return manifest.drop(EPOCH).select(*arrivals.MANIFEST_COLUMNS)


def stream_arrivals(spark: SparkSession, folder: str, lake: Lake | None = None, root: str = "raw") -> DataFrame:
    """Process arrival notifications as a stream into the arrival manifest."""
    lake = lake or Lake.for_session(spark)
    return manifest_stream(spark, table_stream(spark, folder, ARRIVAL_EVENTS), lake, root)
