"""Test WARC I/O. All pages and URLs are synthetic, and record corruption is deliberate."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard

from martkit.llm.reports import archived_pages
from martkit.llm.warc import read_archives, write_archives
from martkit.llm.warc_format import (
    ArchiveError,
    ArchiveReader,
    encode_record,
    write_frames,
)
from martkit.reporting import create_local_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import generate_text, same_rows, with_clashing_columns
from tests.tables import read_rows

PAGE_COLUMNS = "page_id bigint, url string, html string"


def record(record_id):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:x:{record_id}>",
        "WARC-Date": "2021",
    }
    return encode_record(fields, generate_text(record_id, 60).encode())


def build_archive(records):
    stream = io.BytesIO()
    write_frames(stream, records, 3)
    return stream.getvalue()


def read(data, max_record_bytes=2**20):
    return list(ArchiveReader(io.BytesIO(data), len(data), max_record_bytes))


def outcomes(data, **limits):
    results = [entry[2] for entry in read(data, **limits)]
    return [
        str(result) if isinstance(result, ArchiveError) else result.payload
        for result in results
    ]


def edge_case_pages():
    pages = [
        (i, f"https://example.org/{i}", f"<p>{generate_text(i % 40, 80)}</p>")
        for i in range(60)
    ]
    return [
        *pages,
        *[(100 + i, "https://example.org/hot", "<p>Not found</p>") for i in range(30)],
        *[(200, "https://example.org/ü b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\x00")]
        * 2,
        *((202, None, None), (201, "", ""), (None, "x", "<p>Not found</p>")),
        (-1, "https://example.org/long", "語" * 400_000),
    ]


def test_each_record_is_one_frame_requiring_the_archive_dictionary():
    records = [record(record_id) for record_id in range(200)]
    data = build_archive(records)
    magic, length = struct.unpack_from("<II", data)
    assert magic == 0x184D2A5D
    dictionary = zstandard.decompress(data[8 : 8 + length])
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    frames = [data[offset : offset + size] for offset, size, _ in read(data)]
    assert [decompressor.decompress(frame) for frame in frames] == records
    assert "bad frame" in outcomes(frames[0])[0]

    uncompressed_dict_frame = struct.pack("<II", magic, len(dictionary)) + dictionary
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    assert outcomes(uncompressed_dict_frame + extension_frame.join(frames)) == outcomes(
        data
    )


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.1", b"WARC/7", "no WARC version"),
        (b"WARC-Date: 2021\r\n", b"", "lacks warc-date"),
        (b"WARC-Date:", b"WARC Date", "no header field"),
        (b"Content-Length: ", b"Content-Length: 1", "content-length is"),
        (b"Content-Length: ", b"Content-Length: -", "content-length is"),
        (b"ka", b"ko", "warc-block-digest doesn't match"),
        (
            b"WARC-Date",
            b"WARC-Payload-Digest: sha1:AAAA\r\nWARC-Date",
            "warc-payload-digest",
        ),
    ],
)
def test_reports_invalid_record_and_reads_adjacent_records(old, new, complaint):
    first, error, last = outcomes(
        build_archive([record(0), record(1).replace(old, new), record(2)])
    )
    assert complaint in error and (first, last) == (
        generate_text(0, 60).encode(),
        generate_text(2, 60).encode(),
    )


def test_reads_folded_headers_and_warc_1_0():
    legacy_record = (
        record(0)
        .replace(b"WARC/1.1", b"WARC/1.0")
        .replace(b": 2021", b": 2021\r\n\t03")
    )
    assert read(build_archive([legacy_record]))[0][2].fields["warc-date"] == "2021 03"


def test_reader_recovers_after_corrupt_frames():
    valid = build_archive([record(0)])
    payload = generate_text(0, 60).encode()
    corrupt = valid[:50] + bytes([valid[50] ^ 1]) + valid[51:]
    oversized = zstandard.compress(bytes(2**22))
    results = outcomes(
        b"".join([b"junk", valid, corrupt, valid, oversized, valid, valid[:-9]])
    )
    assert results[1::2] == [payload] * 3 and all(
        "bad frame" in error for error in results[::2]
    )
    assert "ends inside" in results[-1]
    assert "content-length" in outcomes(build_archive([record(0) * 2]))[0]


def test_report_on_edge_case_and_sample_pages(spark, as_if_large, sample_dir, tmp_path):
    sample = [
        (1000 + r["page_id"], r["url"], r["html"])
        for r in read_rows(sample_dir, "pages")
    ]
    rows = edge_case_pages() + sample
    pages = with_clashing_columns(create_local_df(spark, rows, PAGE_COLUMNS))
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    expected, first_id_by_payload = [], {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in first_id_by_payload else "response"
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                record_type,
                first_id_by_payload.get(payload),
            )
        )
        first_id_by_payload.setdefault(payload, page_id)
    assert_rows_equal(archived_pages(spark, str(tmp_path)), expected)


def test_revisit_records_resolve_to_payloads_across_files(spark, folder):
    pages = create_local_df(spark, edge_case_pages(), PAGE_COLUMNS)
    files = write_archives(
        pages, folder.uri, revisit_from=1, archive_bytes=400_000
    ).collect()
    assert len(files) > 1 and sum(file.records for file in files) == len(
        edge_case_pages()
    )
    records = read_archives(spark, folder.uri).collect()
    assert same_rows(
        read_archives(spark, folder.uri, stream_above=0).collect(), records
    )
    payloads = {row.record_id: row.payload for row in records}
    restored = [
        payloads[row.fields.get("warc-refers-to", row.record_id)] for row in records
    ]
    assert sorted(restored) == sorted(
        (html or "").encode() for *_, html in edge_case_pages()
    )
    assert (
        sum(row.record_type == "response" and not row.payload for row in records) == 2
    )
    with pytest.raises(FileExistsError):
        write_archives(pages, folder.uri)


def test_truncated_archive_raises_if_strict_and_yields_error_row_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.zst").write_bytes(build_archive([record(0), record(1)])[:-5])
    (tmp_path / "empty.warc.zst").write_bytes(b"")
    permissive_df = read_archives(spark, str(tmp_path), strict=False)
    actual = permissive_df.selectExpr("record_id", "error IS NULL")
    assert_rows_equal(actual, [("<urn:x:0>", True), (None, False)])
    with pytest.raises(Exception, match="cut.warc.zst at byte"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_table(spark, folder):
    assert (
        write_archives(create_local_df(spark, [], PAGE_COLUMNS), folder.uri).collect()
        == []
    )
    assert read_archives(spark, folder.uri).collect() == []
