"""Tests for tokenization, bin packing and token shards against the reference tokenizer and linear searches."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rarelab.llm.bin_packing import best_fit_decreasing, first_fit_decreasing
from rarelab.llm.jobs import export_token_shards, packing_plan
from rarelab.llm.packing import assemble_sequences, pack_chunks, tokenize_into_chunks
from rarelab.llm.token_shards import (
    load_shard,
    position_ids,
    read_token_segments,
    write_token_shards,
)
from rarelab.llm.tokens import TextEncoder
from tests.checking import assert_same_rows
from tests.datasets import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    save_tables,
    to_string_array,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / "byte_bpe_50k.json"))
ENCODER = TextEncoder()
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(n, n) for n in range(60)),
    generate_text("long", 20_000),
]
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u3000'sa1.é😀<",
    " ",
    " ",
    "'ll",
    "<|endoftext|>",
]


def ids_of(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def expected_chunks(keyed_texts, capacity):
    for key, text in keyed_texts:
        ids = np.array(ids_of(text), "<u4")
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            yield key, start, len(chunk), zlib.crc32(chunk), len(ids)


def to_chunk_tuples(rows):
    return [
        (row.doc_id, row.start, row.length, row.ids_crc32, row.doc_tokens)
        for row in rows
    ]


def check_packing_efficiency(rows, sequence_of, capacity):
    """Assert that each sequence is contiguous from offset 0 and return the fraction of non-padding tokens."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[sequence_of(row)]
        end_offsets[sequence_of(row)] += row.length
    assert max(end_offsets.values()) <= capacity
    return sum(end_offsets.values()) / (capacity * len(end_offsets))


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=8,
    )
)
@settings(deadline=None, max_examples=1000)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = ENCODER.encode(to_string_array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == list(
        map(ids_of, texts)
    )


def test_other_tokenizer_types_use_full_text_encoding():
    path = str(TOKENIZER_DIR / "word_bpe_49k.json")
    expected = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in EDGE_CASE_TEXTS], add_special_tokens=False
    )
    ids, _ = TextEncoder(path, end_id=70_000).encode(to_string_array(EDGE_CASE_TEXTS))
    assert ids.tolist() == [
        token for encoding in expected for token in [*encoding.ids, 70_000]
    ]


@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_and_best_fit_match_linear_search(lengths):
    for pack in (first_fit_decreasing, best_fit_decreasing):
        bins, offsets = pack(np.array(lengths, np.int64), 20)
        bin_loads = [0] * len(lengths)
        for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
            candidate_bins = [
                bin_id
                for bin_id, load in enumerate(bin_loads)
                if load + lengths[item] <= 20
            ]
            if pack is first_fit_decreasing:
                assert bins[item] == candidate_bins[0]
            else:
                assert bin_loads[bins[item]] == max(
                    bin_loads[bin_id] for bin_id in candidate_bins
                )
            assert offsets[item] == bin_loads[bins[item]]
            bin_loads[bins[item]] += lengths[item]


def test_sequences_contain_each_token_once_regardless_of_partitioning(spark):
    chunks = tokenize_into_chunks(
        documents(spark, TEXTS).withColumn("length", F.lit("?")), ENCODER, 64
    ).cache()
    packed = pack_chunks(chunks.withColumn("offset", F.lit("?")), 3, 64)
    rows = packed.withColumn("ids_crc32", F.crc32("ids")).collect()
    assert_same_rows(to_chunk_tuples(rows), expected_chunks(enumerate(TEXTS), 64))
    assert check_packing_efficiency(rows, lambda row: row.sequence_id, 64) > 0.99
    assert_same_rows(
        pack_chunks(chunks.repartition(5), 3, 64).collect(), [row[:-1] for row in rows]
    )
    assert sorted(pack_chunks(chunks, 3, 64, seed=1).collect()) != sorted(
        row[:-1] for row in rows
    )

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 64, pad_id=9).collect()
    }
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in rows
    )
    for row in sequences.values():
        assert np.frombuffer(row.ids, "<u4")[sum(row.lengths) :].tolist() == [9] * (
            64 - sum(row.lengths)
        )
    chunks.unpersist()


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    [chunk] = tokenize_into_chunks(
        spark.sql("SELECT 1 AS doc_id, string(X'6120FF') AS text"), ENCODER
    ).collect()
    assert np.frombuffer(chunk.ids, "<u4").tolist() == ids_of("a \ufffd")


def test_duplicate_rows_are_all_packed_without_group_skew(spark):
    duplicates = spark.range(600, numPartitions=2).selectExpr(
        "bigint(NULL) AS doc_id", "'the same text' AS text"
    )
    groups = (
        pack_chunks(tokenize_into_chunks(duplicates, ENCODER), 6)
        .groupBy(F.shiftright("sequence_id", 32))
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in groups) == 600 and max(size for _, size in groups) < 150
    )


def test_shards_contain_each_token_once_with_lengths_and_position_ids(spark, output):
    docs = documents(spark, TEXTS).withColumns(
        {"doc_id": F.nullif("doc_id", F.lit(3)), "ids": F.lit(0)}
    )
    manifest = write_token_shards(
        docs.union(docs), output, ENCODER, capacity=60, shard_tokens=2000, pad_id=9
    ).collect()
    rows = (
        read_token_segments(spark, output)
        .withColumn("ids_crc32", F.crc32("ids"))
        .collect()
    )
    keyed_texts = [(None if key == 3 else key, text) for key, text in enumerate(TEXTS)]
    assert_same_rows(to_chunk_tuples(rows), expected_chunks(keyed_texts * 2, 60))
    assert (
        len(manifest) > 4
        and check_packing_efficiency(rows, lambda row: (row.file, row.row), 60) > 0.99
    )

    for entry in manifest:
        with open(f"{output}/{entry.file}", "rb") as file:
            shard = load_shard(file)
        lengths = np.diff(shard.cu_seqlens)
        is_padding = np.repeat(shard.segments["start"] < 0, lengths)
        assert np.load(f"{output}/{entry.file}", mmap_mode="r").shape == (
            entry.n_sequences,
            60,
        )
        assert position_ids(shard).ravel().tolist() == [
            pos for length in lengths for pos in range(length)
        ]
        assert (shard.ids.ravel()[is_padding] == 9).all() and (
            ~is_padding
        ).sum() == entry.n_tokens

    Path(output, manifest[0].file).write_bytes(b"cut short")
    with pytest.raises(Exception, match="does not match the manifest"):
        read_token_segments(spark, output).collect()


@pytest.mark.parametrize(
    ("job", "sequence_of"),
    [
        (packing_plan, lambda row: row.sequence_id),
        (export_token_shards, lambda row: (row.file, row.row)),
    ],
)
def test_jobs_pack_efficiently_and_handle_empty_corpus(
    spark, tiny_dir, tmp_path, job, sequence_of
):
    rows = job(spark, tiny_dir).collect()
    doc_rows = read_rows(tiny_dir, "documents")
    assert_same_rows(
        to_chunk_tuples(rows),
        expected_chunks(((row["doc_id"], row["text"]) for row in doc_rows), 2048),
    )
    assert check_packing_efficiency(rows, sequence_of, 2048) > 0.97
    assert (
        job(spark, save_tables(tmp_path, documents=documents(spark, []))).collect()
        == []
    )
