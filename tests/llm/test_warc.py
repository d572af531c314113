import base64
import gzip
import hashlib
from datetime import datetime

import pytest

from rookery.llm import warc
from rookery.llm.corpus import PAGES_SCHEMA
from tests.llm.support import random_text, create_dataframe, with_conflicting_columns
from tests.support import collect_by_key, values

# Synthetic records as another tool might write them: an older WARC version, different header casing and a folded header.
EXTERNAL_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\ncontent-length: 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI:\r\n file:///a\r\nContent-Length: 6\r\n\r\na\r\n\r\nb\r\n\r\n",
]


def round_trip_warc(spark, base_dir, pages_df, **options):
    warc.write_archives(pages_df, f"{base_dir}/whole", datetime(2024, 2, 1), **options)
    warc.normalise_archives(spark, f"{base_dir}/whole", f"{base_dir}/split")
    return warc.read_records(
        warc.read_index(spark, f"{base_dir}/split"), f"{base_dir}/split"
    )


@pytest.mark.usefixtures("cluster_like")
def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    # One body contains a fake record boundary, and one URL attempts header injection.
    bodies = [
        None,
        "",
        "é中😀\x00",
        EXTERNAL_RECORDS[1].decode(),
        random_text(1, 500_000),
        *["<p>copy</p>"] * 40,
        "<p>own</p>",
    ]
    urls = [
        None,
        "https://example.test/é a\r\nContent-Length: 1",
        *["https://example.test/"] * len(bodies),
    ]
    rows = list(zip(range(-1, len(bodies)), urls, bodies))
    pages_df = with_conflicting_columns(
        create_dataframe(
            spark, PAGES_SCHEMA, [*rows[::-1], rows[2], (None, None, "no id")]
        )
    )
    records_by_id = collect_by_key(
        warc.resolve_revisits(round_trip_warc(spark, tmp_path / "a b", pages_df)),
        "page_id",
    )

    assert len(records_by_id) == len(rows)
    first_id_by_payload = {}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        record = records_by_id[page_id]
        assert (record.payload, record.refers_to) == (
            payload,
            first_id_by_payload.get(payload),
        )
        assert (
            record.payload_digest
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert record.record_type == (
            "revisit" if payload in first_id_by_payload else "response"
        )
        first_id_by_payload.setdefault(payload, page_id)
    assert (records_by_id[-1].url, records_by_id[0].url) == (
        "about:blank",
        "https://example.test/%C3%A9%20a%0D%0AContent-Length:%201",
    )


def test_small_payloads_are_not_written_as_revisit_records(spark, tmp_path):
    pages_df = create_dataframe(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, None, html)
            for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
        ],
    )
    records_df = round_trip_warc(spark, tmp_path, pages_df, min_revisit_bytes=3)
    assert values(
        records_df.filter("record_type = 'revisit'"), "page_id", "payload"
    ) == [(3, b"")]
    assert values(
        warc.resolve_revisits(records_df.filter("page_id = 3")), "payload", "refers_to"
    ) == [(None, None)]


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    source_dir = tmp_path / "whole"
    target_dir = tmp_path / "split"
    warc_bytes = b"".join(EXTERNAL_RECORDS)
    source_dir.mkdir()
    (source_dir / "one stream.warc.gz").write_bytes(gzip.compress(warc_bytes))
    (source_dir / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_RECORDS))
    )
    # Intentionally corrupt archives: one has a truncated record, the other is not gzipped.
    (source_dir / "cut.warc.gz").write_bytes(gzip.compress(warc_bytes[:-7]))
    (source_dir / "plain.warc.gz").write_bytes(warc_bytes)

    report = values(warc.normalise_archives(spark, str(source_dir), str(target_dir)))
    assert [(record_count, error is None) for _, record_count, error in report] == [
        (1, False),
        (2, True),
        (2, True),
        (0, False),
    ]
    index_df = warc.read_index(spark, str(target_dir))
    entries = values(index_df, "archive", "offset", "length")
    members = [
        gzip.decompress((target_dir / name).read_bytes()[offset:][:length])
        for name, offset, length in entries
    ]
    assert members == EXTERNAL_RECORDS[:1] + EXTERNAL_RECORDS * 2
    assert (
        gzip.decompress((target_dir / "one stream.warc.gz").read_bytes()) == warc_bytes
    )
    assert (
        values(
            warc.read_records(index_df.filter("url = 'file:///a'"), str(target_dir)),
            "payload",
        )
        == [b"a\r\n\r\nb"] * 2
    )
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(source_dir), str(target_dir))


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        warc.resolve_revisits(
            round_trip_warc(spark, tmp_path, create_dataframe(spark, PAGES_SCHEMA, []))
        ).collect()
        == []
    )
