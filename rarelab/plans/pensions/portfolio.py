"""Load the client and payroll tables and join them into a labelled cohort."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelab.functions.columns import equality_flag, presence_flag, quoted
from rarelab.operators.balance import ClassCounts
from rarelab.operators.joins import JoinKeyPair, left_join, shared_keys
from rarelab.operators.profiling import joined_non_null_counts
from rarelab.operators.rows import require_known_columns, with_content_id
from rarelab.plans.pensions.schema import (
    CLIENT_ID,
    CLIENT_KEY,
    HOLDER,
    INSURED,
    LABEL,
    MARKER,
    NAME_FLAG,
    PAYROLL_ID,
    PII_COLUMNS,
    PRIVATE_COLUMNS,
    RELATIONS,
    ROW_IDS,
)
from rarelab.sources.database import DEFAULT_SLICES, Database, open_source
from rarelab.sources.folders import materialize
from rarelab.sources.tables import read_table


def label_deaths(payroll_df: DataFrame) -> DataFrame:
    """Replace the death marker with a ``death`` label that is 1 for any non-null marker value."""
    return payroll_df.withColumn(LABEL, presence_flag(F.col(MARKER))).drop(MARKER)


def _masked_snapshot(rows: DataFrame) -> DataFrame:
    """Materialize a snapshot with PII columns set to null, so their values are never fetched."""
    null_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in rows.schema
        if field.name in PII_COLUMNS
    }
    return materialize(rows.withColumns(null_cols))


@dataclass(frozen=True)
class Portfolio:
    """The client and payroll tables of a pension portfolio.

    ``clients`` has one row per client record version, and ``payroll`` has one row per monthly payment.
    ``relation`` selects the join key pairs, and ``private`` lists the columns excluded from exports.
    """

    clients: DataFrame
    payroll: DataFrame
    relation: str = "key"
    private: Sequence[str] = PRIVATE_COLUMNS

    def __post_init__(self) -> None:
        if self.relation not in RELATIONS:
            raise ValueError(
                f"unknown relation {self.relation!r}; choose from {', '.join(RELATIONS)}"
            )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, relation: str = "key"
    ) -> Portfolio:
        """Load the client and payroll tables from a data directory."""
        clients_df, payroll_df = (
            read_table(spark, data_dir, name)
            for name in ("pension_clients", "pension_payroll")
        )
        return cls(clients_df, payroll_df, relation)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        clients: str,
        payroll: str,
        *,
        database: Database | None = None,
        relation: str = "key",
        rename: Mapping[str, str] | None = None,
        drop: Sequence[str] = (),
        strict: bool = False,
        slices: int = DEFAULT_SLICES,
    ) -> Portfolio:
        """Load both tables from Parquet paths or ``database``, lowercasing and renaming their columns.

        ``drop`` lists additional private columns. With ``strict``, a column found in neither table raises
        an error. Database tables are read once into a snapshot, using ``slices`` partitions and excluding
        PII values. Later passes read the snapshot, so they see consistent data and add no database load.
        Row IDs are not required.
        """
        dfs = [
            open_source(
                spark,
                source,
                database,
                rename=rename,
                slice_by=[row_id, CLIENT_KEY],
                slices=slices,
            )
            for source, row_id in ((clients, CLIENT_ID), (payroll, PAYROLL_ID))
        ]
        drop = [name.lower() for name in drop]
        if strict:
            require_known_columns(drop, *dfs)
        return cls(
            *(map(_masked_snapshot, dfs) if database else dfs),
            relation,
            (*PRIVATE_COLUMNS, *drop),
        )

    @property
    def pairs(self) -> Sequence[JoinKeyPair]:
        return RELATIONS[self.relation]

    def without(self, columns: Sequence[str]) -> Portfolio:
        """Return a copy with the given columns dropped from both tables, where present."""
        return replace(
            self,
            clients=self.clients.drop(*columns),
            payroll=self.payroll.drop(*columns),
        )

    def with_row_ids(self) -> Portfolio:
        """Return a copy with a content-derived row ID added to any table that has no row ID column."""
        clients_df = with_content_id(self.clients, CLIENT_ID)
        payroll_df = with_content_id(self.payroll, PAYROLL_ID)
        return replace(self, clients=clients_df, payroll=payroll_df)

    def cohort(
        self, drop: Iterable[str] = PII_COLUMNS, hot_clients: DataFrame | None = None
    ) -> DataFrame:
        """Build the cohort by left joining each payroll row to all matching client versions.

        For non-key columns present in both tables, the client's column is kept.
        ``holder_eq_insured`` flags whether both names are non-null and equal, and ``death`` is the
        label. Unknown and duplicate columns in ``drop`` are ignored. ``hot_clients`` optionally supplies
        precomputed :func:`~rarelab.operators.joins.hot_keys` for the client table.
        """
        drop = set(drop)
        join_keys = {name for pair in self.pairs for name in pair}
        pruned = self.without(
            sorted(drop - join_keys - {*ROW_IDS, HOLDER, INSURED, MARKER})
        )
        id_cols = {
            name: name
            for name in ROW_IDS
            if name in pruned.payroll.columns + pruned.clients.columns
        }
        id_kwargs = {
            "fact_id": id_cols.get(PAYROLL_ID),
            "dimension_id": id_cols.get(CLIENT_ID),
        }
        fact_df = label_deaths(pruned.payroll)
        joined_df = left_join(
            fact_df,
            pruned.clients,
            self.pairs,
            hot_in_dimension=hot_clients,
            **id_kwargs,
        )
        ordered_cols = dict.fromkeys(
            [*id_cols, *shared_keys(self.pairs), *joined_df.drop(LABEL).columns]
        )
        name_match_flag = equality_flag(F.col(HOLDER), F.col(INSURED)).alias(NAME_FLAG)
        return joined_df.select(
            *map(quoted, ordered_cols), name_match_flag, LABEL
        ).drop(*drop)

    def exported_columns(self) -> list[str]:
        """Return the cohort's column names, excluding private columns."""
        columns = [
            *shared_keys(self.pairs),
            *self.clients.columns,
            *self.payroll.columns,
            NAME_FLAG,
            LABEL,
        ]
        return [
            name
            for name in dict.fromkeys(columns)
            if name not in (*self.private, MARKER)
        ]

    def with_copies(self, per_key_df: DataFrame) -> DataFrame:
        """Add ``copies``, the join fan-out (cohort rows per payroll row), to payroll aggregated by join key."""
        clients_by_key = self.clients.groupBy(
            *(F.col(pair.dimension).alias(pair.fact) for pair in self.pairs)
        )
        version_counts_df = clients_by_key.agg(F.count("*").alias("copies"))
        return per_key_df.join(
            version_counts_df, [pair.fact for pair in self.pairs], "left"
        ).fillna(1, ["copies"])

    def class_counts(self) -> ClassCounts:
        """Compute the cohort's class counts from per-key aggregates, avoiding the row-level join."""
        per_key_df = self.payroll.groupBy(*(pair.fact for pair in self.pairs)).agg(
            F.count_if(F.col(MARKER).isNull()).alias("n_negative"),
            F.count(MARKER).alias("n_positive"),
        )
        totals_df = self.with_copies(per_key_df).agg(
            *(
                F.sum(F.col(name) * F.col("copies"))
                for name in ("n_negative", "n_positive")
            )
        )
        return ClassCounts(*(total or 0 for total in totals_df.first()))

    def presence(self, by: Sequence[str] = ()) -> DataFrame:
        """Count non-null values in the cohort's exported columns, avoiding the row-level join."""
        # The name flag is never null, so a constant placeholder gives the same non-null count.
        payroll_df = label_deaths(self.payroll).withColumn(NAME_FLAG, F.lit(0))
        return joined_non_null_counts(
            payroll_df, self.clients, self.pairs, by, skip=self.private
        )
