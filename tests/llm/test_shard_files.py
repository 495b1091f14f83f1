"""Tests for the shard file commit protocol under task failures and retries."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext

from rarelab.llm.shard_files import PendingFile, read_shards, write_shards


def test_uncommitted_and_duplicate_attempts_are_ignored_and_failed_job_publishes_nothing(
    spark, output
):
    def commit_then_fail(folder, batches):
        yield PendingFile(folder).commit("early")
        raise OSError("executor lost")

    def write_with_simulated_retries(folder, batches):
        content = bytes(value for batch in batches for value in batch["id"].to_pylist())
        PendingFile(folder).write(content[:1])
        for _ in range(2):
            file = PendingFile(folder)
            file.write(content)
            entry = file.commit(f"part-{TaskContext.get().partitionId()}")
        yield entry | {"n_rows": len(content)}

    def read_ids(folder, entry):
        yield pa.record_batch({"id": list(folder.open(entry["file"]).read())})

    df = spark.range(100, numPartitions=3)
    with pytest.raises(Exception, match="executor lost"):
        write_shards(df, output, commit_then_fail, "n_rows bigint")
    assert not Path(output).exists()
    assert (
        write_shards(df, output, write_with_simulated_retries, "n_rows bigint").count()
        == 3
    )
    assert (
        sorted(read_shards(spark, output, read_ids, "id bigint").collect())
        == df.collect()
    )
