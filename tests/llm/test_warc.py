"""Tests for WARC round trips and record boundary detection. All archives are synthetic."""

import gzip
import hashlib
import io
import tracemalloc
from itertools import accumulate

import pytest

from chatyard.llm.warc import archive_pages, extract_archived_pages
from chatyard.llm.warc_format import read_record, serialize_record
from chatyard.llm.warc_reader import find_archives, read_records
from tests.llm.corpus import prose, with_extra_columns
from tests.rows import NOW, frame, values

PAGE_SCHEMA = "page_id long, url string, html string"


def _make_record(name, block=b"", level=None):
    return serialize_record({"WARC-Type": "resource", "Name": name}, block, level)


@pytest.mark.parametrize("level", [None, 1])
def test_pages_round_trip_and_large_duplicates_become_revisits(spark, tmp_path, level):
    large = "é" * 50
    small = "x" * 99
    nested = _make_record("inner", b"hello").decode() * 3
    rows = [
        (3, "u", large),
        (2, "a b\r\nc", large),
        (2, None, large),
        (None, "", large),
    ]
    rows += [
        (4, "u", small),
        (5, "u", small),
        (6, "u", None),
        (7, "u", ""),
        (8, "u", nested),
    ]
    rows += [(9, "u", prose(0, 900_000))]
    pages = with_extra_columns(
        frame(spark, PAGE_SCHEMA, rows), "payload", "page", "digest", "original"
    )
    archives = archive_pages(
        pages.repartition(2), f"file://{tmp_path}/new", NOW, compression_level=level
    )
    result_df = extract_archived_pages(read_records(archives, split_bytes=500_000))

    def make_expected_row(page_id, _url, html):
        payload = (html or "").encode()
        is_revisit = page_id in (3, None)
        record_fields = (
            ("revisit", 2, None) if is_revisit else ("response", None, payload)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *record_fields,
        )

    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert values(result_df, *columns) == sorted(
        (make_expected_row(*row) for row in rows), key=lambda r: r[0] or 99
    )
    assert values(result_df.filter("page_id = 2"), "url") == ["a%20b%0D%0Ac", None]
    assert values(find_archives(spark, str(tmp_path)), "length") == values(
        archives, "length"
    )


def test_archive_is_standard_gzip_and_revisit_references_its_response(spark, tmp_path):
    pages = frame(
        spark, PAGE_SCHEMA, [(1, "u", "x" * 100), (2, "v", "x" * 100)]
    ).coalesce(1)
    archives = archive_pages(pages, str(tmp_path), NOW)
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert (
        decompressed.startswith(b"WARC/1.1\r\n") and decompressed.count(b"x" * 100) == 1
    )
    fields = {
        f["warc-type"]: f for f in map(dict, values(read_records(archives), "fields"))
    }
    assert fields["revisit"]["warc-refers-to"] == fields["response"]["warc-record-id"]
    assert fields["response"]["warc-date"] == "2024-01-31T18:00:00Z"


@pytest.mark.parametrize(
    ("level", "split_bytes"), [(None, 37), (None, 400), (0, 61), (0, 10**6)]
)
def test_records_inside_payloads_are_rejected_regardless_of_split_boundaries(
    spark, tmp_path, level, split_bytes
):
    # Gzip level 0 does not compress, so the nested members appear verbatim in the file.
    nested = b"".join(_make_record("false", b"x" * n, level) for n in range(6))
    # This nested record shares its enclosing record's terminator, so a real record follows it.
    unterminated = _make_record("false", b"tail")[:-4]
    blocks = [
        b"",
        nested,
        b"WARC/1.1\r\nContent-Length: 99999999\r\n\r\n",
        unterminated,
        nested,
        b"last",
    ]
    records = [_make_record("true", block, level) for block in blocks]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "empty.warc").touch()

    archives = find_archives(spark, str(tmp_path))
    result_df = read_records(archives.union(archives), split_bytes)
    assert values(result_df, "offset", "block") == list(
        zip(accumulate(map(len, records), initial=0), blocks)
    )


@pytest.mark.parametrize("level", [None, 1])
def test_corrupt_archive_raises_unless_allow_damage_is_set(spark, tmp_path, level):
    record = _make_record("a", b"kept", level)
    (tmp_path / "cut.warc").write_bytes(record + record[:-5])
    (tmp_path / "junk.warc").write_bytes(b"junk" + record)
    archives = find_archives(spark, str(tmp_path))
    with pytest.raises(
        ValueError, match=f"2 damaged.*cut.warc from byte {len(record)}"
    ):
        read_records(archives)
    assert values(read_records(archives, allow_damage=True), "block") == [b"kept"]


def test_reads_third_party_record_with_folded_headers(spark, tmp_path):
    block = b"HTTP/1.0 200 OK\r\n\r\n\xff\r\n\r\n"
    header = b"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI: a\r\n\tb\r\n"
    header += b"content-length: 24\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(
        _make_record("info") + header + block + b"\r\n\r\n"
    )
    result_df = extract_archived_pages(
        read_records(find_archives(spark, str(tmp_path)))
    )
    assert values(result_df, "page_id", "url", "payload") == [
        (None, "a b", b"\xff\r\n\r\n")
    ]


def test_empty_input_produces_no_archives_or_records(spark, tmp_path):
    archives = archive_pages(frame(spark, PAGE_SCHEMA, []), str(tmp_path), NOW)
    assert (
        values(archives) == values(extract_archived_pages(read_records(archives))) == []
    )


@pytest.mark.parametrize("content", ["no record", "one record", "many records"])
def test_validating_a_gzip_bomb_uses_bounded_memory(content):
    content_factories = {
        "no record": lambda: bytes(32 << 20),
        "one record": lambda: _make_record("large", bytes(32 << 20)),
        "many records": lambda: _make_record("small", bytes(1 << 10)) * (32 << 10),
    }
    member = gzip.compress(content_factories[content](), 1)
    tracemalloc.start()
    record = read_record(
        io.BytesIO(member), 0, len(member), compressed=True, with_block=False
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (record and record.end) == (len(member) if content == "one record" else None)
    assert peak < 8 << 20


@pytest.mark.parametrize("level", [None, 0, 9])
@pytest.mark.parametrize("size", [0, 8_100, 8_192, 3 << 20])
def test_read_record_stops_at_boundary_and_returns_none_if_truncated(level, size):
    record = _make_record("a", b"x" * size, level)

    def read(data):
        return read_record(io.BytesIO(data), 0, len(data), compressed=level is not None)

    assert read(record * 2)[1:] == (b"x" * size, len(record))
    assert not any(read(record[:-missing_bytes]) for missing_bytes in range(1, 40))
