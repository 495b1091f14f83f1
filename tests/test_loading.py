"""Tests that loaders ingest each line exactly once across incremental and interrupted runs."""

import pyarrow.parquet as pq
import pytest

from rarelab.operators import ingest
from rarelab.plans.payments.loading import payment_csv_ingest
from rarelab.sources.folders import write_table
from tests.checking import assert_same_rows
from tests.datasets import add_file


def stop_before_quarantine(rows, path):
    if "quarantine" in path:
        raise KeyboardInterrupt
    return write_table(rows, path)


@pytest.mark.parametrize(("job", "table"), [(payment_csv_ingest, "payment_lines")])
def test_incremental_loads_match_full_load_despite_interruption(
    spark, odd_dir, tmp_path, monkeypatch, job, table
):
    lines = pq.read_table(f"{odd_dir}/{table}.parquet")
    data_dir = tmp_path / "data"
    incremental_dir = f"{tmp_path}/stepwise"
    full_dir = f"{tmp_path}/at-once"
    add_file(data_dir, table, lines[0::3])
    job(spark, str(data_dir), output=incremental_dir)

    add_file(data_dir, table, lines[1::3])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ingest, "write_table", stop_before_quarantine)
        job(spark, str(data_dir), output=incremental_dir)

    add_file(data_dir, table, lines[2::3])
    loaded_df = job(spark, str(data_dir), output=incremental_dir)
    assert_same_rows(
        loaded_df.collect(), job(spark, odd_dir, output=full_dir).collect()
    )
    quarantine_dfs = (
        spark.read.parquet(f"{path}/quarantine").drop("delivery")
        for path in (incremental_dir, full_dir)
    )
    assert_same_rows(*(df.collect() for df in quarantine_dfs))
