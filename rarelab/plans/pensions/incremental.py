"""Incremental loading of a persisted cohort."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelab.operators.joins import anti_join, bloom_filter_by_key
from rarelab.plans.pensions.portfolio import Portfolio
from rarelab.plans.pensions.schema import (
    CLIENT_ID,
    CLIENT_KEY,
    HOLDER,
    LABEL,
    PAYROLL_ID,
    PII_COLUMNS,
    RELATIONS,
    ROW_IDS,
)
from rarelab.sources.folders import (
    freeing_intermediates,
    materialize,
    new_scratch_path,
    list_partition_numbers,
    publishing,
    write_table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IncrementalCohort:
    """An append-only cohort stored in ``folder``, with one ``load=<number>`` partition per merged load.

    A joined pair of payroll row and client version is immutable, so each load only appends its new pairs
    and unmatched payroll rows. Unmatched rows are filtered out on read once a client with their key
    arrives. Each load also stores its source rows, sorted by key, for later loads to join against.
    """

    spark: SparkSession
    folder: str

    def loads(self) -> list[int]:
        """Return the numbers of the fully merged loads."""
        return list_partition_numbers(self.spark, self.folder, "load")

    def read(self) -> DataFrame:
        """Read the cohort across all merged loads. ``load_no`` identifies the load that produced each row."""
        load_numbers = self.loads()
        if not load_numbers:
            raise FileNotFoundError(f"no load has been merged into {self.folder}")
        cohort = self._table("cohort", load_numbers)
        is_matched = F.col(CLIENT_ID).isNotNull()
        clients = self._table("clients", load_numbers)
        unmatched = anti_join(
            cohort.filter(~is_matched), clients, RELATIONS["key"], fact_id=PAYROLL_ID
        )
        return cohort.filter(is_matched).union(unmatched)

    def merge(self, clients: DataFrame, payroll: DataFrame, load_no: int) -> None:
        """Merge newly loaded rows, so that :meth:`read` matches a full rebuild.

        The merge is atomic and idempotent.
        """
        previous_loads = self.loads()
        if load_no in previous_loads:
            log.info("Load %d is already in %s", load_no, self.folder)
            return
        if previous_loads and load_no < previous_loads[-1]:
            raise ValueError(f"load {load_no} cannot follow load {previous_loads[-1]}")

        with publishing(
            self.spark, f"{self.folder}/load={load_no}"
        ) as staging_dir, freeing_intermediates():

            def write_source(table_name: str, df: DataFrame) -> DataFrame:
                return write_table(
                    df.drop(*PII_COLUMNS).sortWithinPartitions(CLIENT_KEY),
                    f"{staging_dir}/{table_name}",
                )

            new_load = Portfolio(
                write_source("clients", clients), write_source("payroll", payroll)
            )
            cohort = (
                self._new_rows(new_load, previous_loads)
                if previous_loads
                else new_load.cohort()
            )
            cohort.withColumn("load_no", F.lit(load_no)).write.parquet(
                f"{staging_dir}/cohort"
            )

    def history(
        self, table_name: str, load_numbers: list[int], other_side: DataFrame
    ) -> DataFrame:
        """Return stored ``clients`` or ``payroll`` rows that may join to ``other_side``, without shuffling them.

        A key range predicate prunes row groups, and a Bloom filter of bounded size drops nearly all
        remaining non-matching rows.
        """
        min_key, max_key = other_side.agg(F.min(CLIENT_KEY), F.max(CLIENT_KEY)).first()
        in_range = self._table(table_name, load_numbers).filter(
            F.col(CLIENT_KEY).between(min_key, max_key)
        )
        return bloom_filter_by_key(in_range, CLIENT_KEY, other_side)

    def _new_rows(self, new_load: Portfolio, previous_loads: list[int]) -> DataFrame:
        """Join the new load and the history of its keys, keeping rows where at least one side is new."""

        def union_with_history(
            table_name: str, new_rows: DataFrame, other_side: DataFrame
        ) -> DataFrame:
            history = materialize(self.history(table_name, previous_loads, other_side))
            return new_rows.withColumn(f"_new_{table_name}", F.lit(True)).unionByName(
                history, allowMissingColumns=True
            )

        affected = Portfolio(
            union_with_history("clients", new_load.clients, new_load.payroll),
            union_with_history("payroll", new_load.payroll, new_load.clients),
        )
        return (
            affected.cohort()
            .filter("_new_clients OR _new_payroll")
            .drop("_new_clients", "_new_payroll")
        )

    def _table(self, table_name: str, load_numbers: list[int]) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{self.folder}/load={load_no}/{table_name}" for load_no in load_numbers)
        )


def merge_cohort_load(
    spark: SparkSession, clients: str, payroll: str, output: str, load_no: int
) -> DataFrame:
    """Merge one load, given as Parquet paths of its new rows, into the cohort stored in ``output``."""
    cohort = IncrementalCohort(spark, output)
    cohort.merge(spark.read.parquet(clients), spark.read.parquet(payroll), load_no)
    return cohort.read()


def cohort_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = "2023-10-01 00:00:00",
    output: str | None = None,
) -> DataFrame:
    """Run an initial load of rows whose ``loaded_at`` is null or before ``cutoff``, then merge in the rest."""
    portfolio = Portfolio.from_folder(spark, data_dir)
    cohort = IncrementalCohort(
        spark, output or new_scratch_path(spark, "stored-cohort")
    )
    is_incremental = F.col("loaded_at") >= F.lit(cutoff).cast("timestamp_ntz")
    for load_no, load_filter in {
        1: F.col("loaded_at").isNull() | ~is_incremental,
        2: is_incremental,
    }.items():
        cohort.merge(
            portfolio.clients.filter(load_filter),
            portfolio.payroll.filter(load_filter),
            load_no,
        )
    return cohort.read().select(*ROW_IDS, CLIENT_KEY, HOLDER, LABEL, "load_no")
