"""Tests for WARC archives: lossless round trips, deterministic output and commits."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rarelab.llm.jobs import archive_pages
from rarelab.llm.warc import read_archives, write_archives
from rarelab.sources.tables import create_local_df
from tests.checking import assert_same_rows
from tests.datasets import read_rows
from tests.llm.corpus import generate_text

SCHEMA = "page_id bigint, url string, html string"
# These pages are synthetic test data, including the header and record injection attempts.
PAGES = [
    *(
        (
            n,
            f"https://example.com/{n % 7}" if n % 3 else "https://example.com/hot",
            generate_text(n, 150),
        )
        for n in range(90)
    ),
    *((n, f"https://example.org/{n}", "<p>copy</p>") for n in range(100, 140)),
    (200, None, None),
    (201, "", ""),
    (
        202,
        "https://example.com/é x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n😀",
    ),
    (203, "https://example.com/long", generate_text("long", 300_000)),
    (None, "https://example.com/unnumbered", "<p>copy</p>"),
]


def expected_records(pages, min_revisit_bytes=0):
    payloads = {key: (html or "").encode() for key, _, html in pages}
    response_ids = {
        payloads[key]: key
        for key in sorted(payloads, key=lambda key: (key is not None, key))
    }
    for key, payload in payloads.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_response = response_ids[payload] == key or len(payload) < min_revisit_bytes
        yield key, len(payload), digest, *(
            ("response", None) if is_response else ("revisit", response_ids[payload])
        )


def summary(records):
    return [
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        for r in records
    ]


def read_warc_files(folder):
    return {
        path.name: path.read_bytes() for path in sorted(Path(folder).glob("*.warc.gz"))
    }


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_pages_round_trip_and_revisit_records_refer_to_max_page_id(
    spark, output, min_revisit_bytes
):
    pages = create_local_df(spark, PAGES + PAGES[85:95], SCHEMA).withColumns(
        {"payload": F.lit(1), "shard": F.lit("x")}
    )
    write_archives(pages, output, shards=3, min_revisit_bytes=min_revisit_bytes)
    records = read_archives(spark, output).collect()
    assert_same_rows(summary(records), expected_records(PAGES, min_revisit_bytes))
    payloads = {record.record_id: record.payload for record in records}
    restored = {
        record.page_id: payloads[record.refers_to_record or record.record_id].decode()
        for record in records
    }
    assert restored == {key: html or "" for key, _, html in PAGES}


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, tmp_path
):
    pages = create_local_df(spark, PAGES[:130], SCHEMA)
    for name, df in {
        "one": pages.coalesce(1),
        "other": pages.orderBy(F.desc("html")).repartition(5),
    }.items():
        manifest = sorted(
            write_archives(
                df, f"{tmp_path}/{name}", shards=4, max_file_bytes=6000
            ).collect()
        )
    files = read_warc_files(tmp_path / "one")
    assert files == read_warc_files(tmp_path / "other")
    assert [row[:3] for row in manifest] == [
        (n, len(b), hashlib.sha256(b).hexdigest()) for n, b in files.items()
    ]
    assert {row.shard for row in manifest} == {0, 1, 2, 3} and max(
        map(len, files.values())
    ) <= 6000

    lines = gzip.decompress(b"".join(files.values())).split(b"\r\n")
    urls = [
        line.split()[1].decode()
        for line in lines
        if line.startswith(b"WARC-Target-URI")
    ]
    assert urls == sorted(url for _, url, _ in PAGES[:130])
    first_member = zlib.decompressobj(wbits=31).decompress(files[manifest[0].file])
    assert first_member.count(b"WARC/1.1\r\n") == 1 < manifest[0].n_records


def test_reads_only_files_in_manifest_and_detects_corruption(spark, tmp_path):
    folder = tmp_path / "with space"
    [entry] = write_archives(
        create_local_df(spark, PAGES[:3], SCHEMA), str(folder), shards=1
    ).collect()
    original_bytes = (folder / entry.file).read_bytes()
    (folder / "part-000009-00000.warc.gz").write_bytes(original_bytes)
    assert read_archives(spark, str(folder)).count() == 3
    with pytest.raises(FileExistsError):
        write_archives(create_local_df(spark, [], SCHEMA), str(folder))

    (folder / entry.file).write_bytes(
        gzip.compress(gzip.decompress(original_bytes).replace(b"200 OK", b"404 NO"))
    )
    with pytest.raises(Exception, match="is damaged"):
        read_archives(spark, str(folder)).collect()


def test_empty_input_writes_no_archives(spark, output):
    assert write_archives(create_local_df(spark, [], SCHEMA), output).collect() == []
    assert read_archives(spark, output).collect() == []


def test_job_archives_every_page(spark, usual_dir):
    pages = [tuple(row.values()) for row in read_rows(usual_dir, "pages")]
    assert_same_rows(
        summary(archive_pages(spark, usual_dir).collect()), expected_records(pages)
    )
