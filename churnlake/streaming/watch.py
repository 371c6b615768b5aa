"""Abandonment watch: per-customer last-activity state over the movement stream, with an
alert when a customer reaches 60 idle days and when an abandoned customer returns.

Each trigger is one load of movements.  The clock is the latest batch date seen.  Per
trigger the job:

1. aggregates the new movements per (customer, day) - a hot account becomes a few
   hundred day rows before anything is shuffled;
2. puts those days behind the customer's last known active day.  Days after the clock are
   kept in the state and count once the clock reaches them;
3. raises ``abandono`` for every active day that no other follows within 60 days, once the
   clock is 60 days past it, and ``reactivacion`` for every active day that ends such a gap;
4. writes the new state and the alerts under the micro-batch id.

For movements that arrive in date order, how they are split into triggers changes no alert.

The state is a written table, so lineage never grows across triggers, and a replayed
micro-batch reads the state of the epoch before it and rewrites the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.tables import ABANDONED_DAYS, BATCH, CUSTOMERS, TRANSACTIONS
from churnlake.functions import text_date
from churnlake.operators.conform import conform_customers, conform_transactions
from churnlake.operators.master import current_master
from churnlake.sources.lake import Lake
from churnlake.sources.raw import read_source
from churnlake.streaming.common import EPOCH, read_epochs, run_to_completion, table_stream, write_epoch

STATE = "estado_actividad"
ALERTS = "alertas_abandono"
ABANDONMENT_ALERT = "abandono"
RETURN_ALERT = "reactivacion"
ALERT_SCHEMA = "id_cliente string, alerta string, fecha_alerta date, dias_inactivo int, reloj date"
STATE_SCHEMA = "id_cliente string, ultima date, reloj date"


def _latest_state(spark: SparkSession, path: str, epoch_id: int) -> DataFrame:
    previous = read_epochs(spark, path, STATE_SCHEMA, before=epoch_id)
    last_epoch = previous.agg(F.max(EPOCH)).first()[0]
    if last_epoch is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return previous.where(F.col(EPOCH) == last_epoch).drop(EPOCH)


def watch_step(
    state: DataFrame, movements: DataFrame, customers: DataFrame, abandoned: int = ABANDONED_DAYS
) -> tuple[DataFrame, DataFrame, object]:
    """One trigger of the watch: (new state, alerts, new clock) from the previous state,
    new raw movements and the current customers."""
    typed = conform_transactions(movements)
    batch_day = text_date(BATCH)
    clock_prev = state.agg(F.max("reloj")).first()[0]
    clock_new = typed.agg(F.max(batch_day)).first()[0]
    clock = max(d for d in (clock_prev, clock_new) if d is not None) if (clock_prev or clock_new) else None
    now, then = F.lit(clock).cast("date"), F.lit(clock_prev).cast("date")
    arrived = (
        typed.where(F.col("id_cliente").isNotNull() & F.col("fecha_transaccion").isNotNull())
        .groupBy("id_cliente", F.col("fecha_transaccion").alias("fecha"))
        .agg(F.lit(False).alias("known"))
        .join(customers.select("id_cliente"), "id_cliente", "left_semi")
    )
    # State rows after the previous clock are days that were still to come then.
    kept = state.select("id_cliente", F.col("ultima").alias("fecha"), (F.col("ultima") <= then).alias("known"))
    days = kept.unionByName(arrived).groupBy("id_cliente", "fecha").agg(F.max("known").alias("known"))
    customer = Window.partitionBy("id_cliente")
    last_known = F.max(F.when(F.col("known"), F.col("fecha"))).over(customer)
    current = days.where(F.col("fecha") <= now).withColumn("from", last_known)
    current = current.where(F.col("from").isNull() | (F.col("fecha") >= F.col("from")))
    by_day = customer.orderBy("fecha")
    timeline = current.select(
        "id_cliente",
        "fecha",
        "known",
        F.datediff("fecha", F.lag("fecha").over(by_day)).alias("gap"),
        F.lead("fecha").over(by_day).alias("next"),
        F.date_add("fecha", abandoned).alias("crossing"),
    )
    returns = timeline.where(F.col("gap") >= abandoned).select(
        "id_cliente",
        F.lit(RETURN_ALERT).alias("alerta"),
        F.col("fecha").alias("fecha_alerta"),
        F.col("gap").cast("int").alias("dias_inactivo"),
    )
    raised_before = F.col("known") & (F.col("crossing") <= then)
    abandons = timeline.where(
        (F.col("crossing") <= F.coalesce("next", now)) & ~F.coalesce(raised_before, F.lit(False))
    ).select(
        "id_cliente",
        F.lit(ABANDONMENT_ALERT).alias("alerta"),
        F.col("crossing").alias("fecha_alerta"),
        F.lit(abandoned).cast("int").alias("dias_inactivo"),
    )
    latest = timeline.where("next IS NULL").select("id_cliente", F.col("fecha").alias("ultima"))
    to_come = days.where(F.col("fecha") > now).select("id_cliente", F.col("fecha").alias("ultima"))
    new_state = latest.unionByName(to_come).withColumn("reloj", now)
    alerts = returns.unionByName(abandons).withColumn("reloj", now)
    return new_state, alerts, clock


def watch_stream(
    spark: SparkSession, raw_stream: DataFrame, customers: DataFrame, lake: Lake, abandoned: int = ABANDONED_DAYS
) -> DataFrame:
    """Run the watch over ``raw_stream`` until caught up; return every alert raised."""
    state_path, alerts_path = lake.path(STATE), lake.path(ALERTS)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            state = _latest_state(spark, state_path, epoch_id)
            new_state, alerts, _ = watch_step(state, batch, customers, abandoned)
            write_epoch(alerts, alerts_path, epoch_id)
            write_epoch(new_state, state_path, epoch_id)
        finally:
            batch.unpersist()

    run_to_completion(raw_stream, handle, lake.checkpoint("abandonment_watch"))
    return read_epochs(spark, alerts_path, ALERT_SCHEMA).drop(EPOCH)


def streaming_abandonment_watch(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Alerts for customers reaching 60 idle days or returning, over the movement stream.

    Customers are those of the master delivered so far (every batch of the master).
    """
    lake = lake or Lake.for_session(spark)
    customers = current_master(conform_customers(read_source(spark, folder, CUSTOMERS)))
    return watch_stream(spark, table_stream(spark, folder, TRANSACTIONS), customers, lake)
