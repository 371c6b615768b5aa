"""Customer ids that were typed in different ways, brought together."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import DEFAULT_AS_OF
from churnlake.plans.inputs import SourceTables
from churnlake.tables import BATCH, CUSTOMERS, TRANSACTIONS


def unified_id(raw: Column | str) -> Column:
    """An id without outer white space and with a-z in upper case; NULL if nothing is left."""
    trimmed = F.regexp_replace(raw, r"(?U)\A\s+|\s+\z", "")
    return F.nullif(F.translate(trimmed, string.ascii_lowercase, string.ascii_uppercase), F.lit(""))


def spellings(src: SourceTables) -> DataFrame:
    """Per unified id, how many spellings it has (``escrituras``) in used movements and master
    rows, and how many used movements have another one than the unified (``recuperadas``)."""
    moved = src.used.groupBy("id_cliente").agg(F.count("*").alias("movements"))
    master = src.typed_customers.where((F.col(BATCH) <= src.as_of) & F.col("id_cliente").isNotNull())
    seen = moved.unionByName(master.select("id_cliente", F.lit(0).cast("long").alias("movements")).distinct())
    each = seen.groupBy("id_cliente").agg(F.sum("movements").alias("movements"))
    unified = unified_id("id_cliente")
    return each.groupBy(unified.alias("unified")).agg(
        F.count("*").alias("escrituras"),
        F.sum(F.when(F.col("id_cliente") != unified, F.col("movements")).otherwise(0)).alias("recuperadas"),
    )


def unify_customer_ids(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The customer view after all spellings of an id became one, with how many spellings there
    were, the movements won back, and the status that the customer had before."""
    plain = SourceTables(spark, folder, as_of)
    typed = {TRANSACTIONS: plain.movements, CUSTOMERS: plain.typed_customers}
    typed = {name: rows.withColumn("id_cliente", unified_id("id_cliente")) for name, rows in typed.items()}
    view = SourceTables(spark, folder, as_of, typed=typed).c360
    before = plain.c360.select("id_cliente", F.col("estado_cliente").alias("estado_anterior"))
    counted = spellings(plain).withColumnRenamed("unified", "id_cliente")
    return view.join(counted, "id_cliente").join(before, "id_cliente", "left").select(
        "id_cliente",
        "total_transacciones",
        "ultima_transaccion",
        "estado_cliente",
        "escrituras",
        "recuperadas",
        "estado_anterior",
    )
