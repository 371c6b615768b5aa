"""The typed, lifecycle-ready inputs every query starts from."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.tables import (
    BATCH,
    CHANNEL_CATEGORIES,
    CUSTOMERS,
    LEGACY_TRANSACTIONS,
    TRANSACTIONS,
    TYPE_CATEGORIES,
)
from churnlake.operators.activity import daily_activity, episodes_of, of_customers, reactivations, used_movements
from churnlake.operators.conform import conform_customers, conform_transactions
from churnlake.operators.customer_view import customer_360, dim_customer, fact_abandonment
from churnlake.operators.master import current_master
from churnlake.sources.raw import read_source


class SourceTables:
    """Source tables of one folder, typed and derived lazily for one ``as_of`` date.

    Nothing is computed here: each property is a DataFrame plan that Spark optimises
    together with the query that uses it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: str,
        typed: dict[str, DataFrame] | None = None,
        current: DataFrame | None = None,
    ):
        """``typed`` optionally supplies already-typed movement or master tables (for
        example the lake's typed layer) in place of typing the raw sources, and
        ``current`` a stored current master as of ``as_of``."""
        self.spark = spark
        self.folder = folder
        self.as_of = as_of
        self.typed = dict(typed or {})
        self.current = current

    def raw(self, name: str) -> DataFrame:
        return read_source(self.spark, self.folder, name)

    @cached_property
    def raw_movements(self) -> DataFrame:
        return self.raw(TRANSACTIONS)

    @cached_property
    def raw_customers(self) -> DataFrame:
        return self.raw(CUSTOMERS)

    @cached_property
    def raw_legacy(self) -> DataFrame:
        return self.raw(LEGACY_TRANSACTIONS)

    @cached_property
    def channel_categories(self) -> DataFrame:
        return self.raw(CHANNEL_CATEGORIES)

    @cached_property
    def type_categories(self) -> DataFrame:
        return self.raw(TYPE_CATEGORIES)

    @cached_property
    def movements(self) -> DataFrame:
        """Typed movements of every batch up to ``as_of``."""
        if TRANSACTIONS in self.typed:
            return self.typed[TRANSACTIONS].where(F.col(BATCH) <= self.as_of)
        return conform_transactions(self.raw_movements.where(F.col(BATCH) <= self.as_of))

    @cached_property
    def all_movements(self) -> DataFrame:
        """Typed movements of every batch."""
        return conform_transactions(self.raw_movements)

    @cached_property
    def used(self) -> DataFrame:
        """Movements that count for the lifecycle as of ``as_of`` (any id)."""
        return used_movements(self.movements, self.as_of)

    @cached_property
    def typed_customers(self) -> DataFrame:
        if CUSTOMERS in self.typed:
            return self.typed[CUSTOMERS]
        return conform_customers(self.raw_customers)

    @cached_property
    def customers(self) -> DataFrame:
        """Current master as of ``as_of``: one row per customer id."""
        return current_master(self.typed_customers, self.as_of) if self.current is None else self.current

    @cached_property
    def c360(self) -> DataFrame:
        return customer_360(self.customers, self.used, self.as_of)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dim_customer(self.c360)

    @cached_property
    def fact_abandonment(self) -> DataFrame:
        return fact_abandonment(self.c360)

    @cached_property
    def daily_known(self) -> DataFrame:
        """Active days of current customers (aggregated per day before the join)."""
        return of_customers(daily_activity(self.used), self.customers)

    @cached_property
    def episodes(self) -> DataFrame:
        return episodes_of(self.daily_known)

    @cached_property
    def fact_reactivation(self) -> DataFrame:
        return reactivations(self.episodes)
