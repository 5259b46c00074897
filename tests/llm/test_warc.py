"""Test WARC round trips and replica audits with simulated corruption."""

import base64
import gzip
import hashlib
import io
import random
from datetime import datetime
from pathlib import Path

import pytest

from tests.llm.corpora import generate_text, add_conflicting_columns
from vialflow.llm.fixity import MerkleForest, audit_replicas
from vialflow.llm.warc import read_warc, write_warc
from vialflow.llm.warc_format import encode_record, iter_spans

CAPTURED_AT = datetime(2024, 1, 2, 3, 4, 5)


def make_records(count: int, compress: bool) -> list[bytes]:
    rng = random.Random(1)
    return [
        encode_record(
            {"WARC-Record-ID": f"<{i}>"}, generate_text(rng, 40).encode(), compress
        )
        for i in range(count)
    ]


def corrupt_byte(record: bytes, offset: int) -> bytes:
    return record[:offset] + bytes([record[offset] ^ 0xFF]) + record[offset + 1 :]


def write_replicas(
    base_dir: Path, **replicas: dict[str, list[bytes]]
) -> dict[str, str]:
    for replica, archives in replicas.items():
        for name, records in archives.items():
            (base_dir / replica / name).parent.mkdir(parents=True, exist_ok=True)
            (base_dir / replica / name).write_bytes(b"".join(records))
    return {replica: str(base_dir / replica) for replica in replicas}


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip(spark, tmp_path, compress):
    nested_record = make_records(1, False)[0].decode()
    rows = [
        ("http://a/é", "<p>é\r\n\r\n</p>"),
        (None, None),
        ("", ""),
        ("x", nested_record),
        ("x", nested_record),
    ]
    rows.append(("big", "long " * 500_000))
    pages = spark.createDataFrame(
        [*rows, ("a b\r\nWARC-Type: x", "y")], "url string, html string"
    ).coalesce(2)
    output_dir = f"file://{tmp_path}/a folder"
    manifest = write_warc(
        add_conflicting_columns(pages, "archive"),
        output_dir,
        CAPTURED_AT,
        compress,
        archive_bytes=600,
    ).collect()
    records = read_warc(spark, output_dir).collect()

    expected = [(url, html or "") for url, html in rows] + [
        ("a%20b%0D%0AWARC-Type:%20x", "y")
    ]
    actual = [
        (record.fields.get("warc-target-uri"), record.block.decode())
        for record in records
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert (
        len({record.fields["warc-record-id"] for record in records})
        == sum(row.n_records for row in manifest)
        == 7
    )
    files = {path.name: path.read_bytes() for path in (tmp_path / "a folder").iterdir()}
    assert len(files) > 2
    assert {row.archive: row.n_bytes for row in manifest} == {
        name: len(files[name]) for name in files
    }
    assert all(
        (gzip.decompress(data) if compress else data).startswith(b"WARC/1.1\r\n")
        for data in files.values()
    )
    with pytest.raises(FileExistsError):
        write_warc(pages, output_dir, CAPTURED_AT)


def test_reads_records_from_third_party_writers():
    digest = base64.b32encode(hashlib.sha1(b"abc").digest())
    header = b"WARC/1.0\r\nwarc-type: a\r\n b\r\nWARC-Block-Digest: sha1:" + digest
    record = header + b"\r\nContent-Length:3\r\n\r\nabc\r\n\r\n"
    archive = (
        record
        + gzip.compress(record)
        + record.replace(b"abc", b"abd")
        + b"\0" * 20_000
        + record
    )
    actual = [
        content and (content.fields["warc-type"], content.block)
        for _, _, content in iter_spans(io.BytesIO(archive))
    ]
    assert actual == [("a b", b"abc"), ("a b", b"abc"), None, ("a b", b"abc")]


@pytest.mark.parametrize("compress", [True, False])
def test_corrupt_byte_does_not_affect_adjacent_records(compress):
    first, second, third = make_records(3, compress)
    for offset in range(len(second)):
        spans = list(
            iter_spans(io.BytesIO(first + corrupt_byte(second, offset) + third))
        )
        assert [length for _, length, _ in spans] == [
            len(first),
            len(second),
            len(third),
        ]
        assert spans[0][2] and spans[2][2]


def test_audit_reports_all_replica_differences(spark, tmp_path):
    compressed = make_records(300, True)
    uncompressed = make_records(5, False)
    intact = dict.fromkeys(["same.warc", "cut.warc", "gap.warc"], uncompressed)
    intact |= {"2024/flip.warc.gz": compressed, "lone.warc": uncompressed[:1]}
    corrupted = {
        "same.warc": uncompressed,
        "2024/flip.warc.gz": [
            corrupt_byte(record, 50) if i in (0, 177) else record
            for i, record in enumerate(compressed)
        ],
        "cut.warc": [*uncompressed[:4], uncompressed[4][:-9]],
        "gap.warc": [*uncompressed[:3], uncompressed[4]],
        "lone.warc": [],
    }
    rows = audit_replicas(
        spark, write_replicas(tmp_path, good=intact, bad=corrupted), range_bytes=256
    ).collect()
    assert sorted(
        (row.archive, row.replica, row.finding or "", row.record_id or "")
        for row in rows
    ) == [
        *[("2024/flip.warc.gz", "bad", "corrupt", "")] * 2,
        ("2024/flip.warc.gz", "good", "unmatched", "<0>"),
        ("2024/flip.warc.gz", "good", "unmatched", "<177>"),
        ("cut.warc", "bad", "corrupt", ""),
        ("cut.warc", "good", "unmatched", "<4>"),
        ("gap.warc", "bad", "moved", "<4>"),
        ("gap.warc", "good", "moved", "<4>"),
        ("gap.warc", "good", "unmatched", "<3>"),
        ("lone.warc", "good", "unmatched", "<0>"),
        ("same.warc", "bad", "", ""),
        ("same.warc", "good", "", ""),
    ]
    assert all(row.roots_agree == (row.archive == "same.warc") for row in rows)
    byte_ranges = {(row.offset, row.length) for row in rows if "flip" in row.archive}
    assert byte_ranges == {
        (0, len(compressed[0])),
        (sum(map(len, compressed[:177])), len(compressed[177])),
    }


def test_merkle_traversal_isolates_corrupt_range_across_three_replicas(spark, tmp_path):
    records = make_records(1000, True)
    corrupted = [*records[:600], corrupt_byte(records[600], 50), *records[601:]]
    replicas = write_replicas(
        tmp_path,
        one={"a.warc.gz": records},
        two={"a.warc.gz": records},
        three={"a.warc.gz": corrupted},
    )
    forest = MerkleForest.of(spark, replicas, range_bytes=1024)
    roots = {row.replica: row.root for row in forest.roots().collect()}
    assert roots["one"] == roots["two"] != roots["three"]
    assert len(forest.levels) == 4 and forest.suspect_leaves().count() <= 3 * 5
    expected = [("one", "unmatched"), ("three", "corrupt"), ("two", "unmatched")]
    assert sorted(forest.findings().select("replica", "finding").collect()) == expected


def test_write_and_audit_handle_empty_input(spark, tmp_path):
    empty_pages = spark.createDataFrame([], "url string, html string")
    assert write_warc(empty_pages, f"{tmp_path}/none", CAPTURED_AT).collect() == []
    assert (
        audit_replicas(
            spark, {"absent": f"{tmp_path}/none", "empty": str(tmp_path)}
        ).collect()
        == []
    )
