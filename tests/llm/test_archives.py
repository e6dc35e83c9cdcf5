import gzip
import os
import zlib

from pyspark.sql import functions as F

from lodgeflow.llm.archives import FIELDS, arc_records, convert_arcs, converted_pages, gzip_member, iso_date, mark_revisits, read_warcs, unpacked, write_warcs

# Archives made up for the tests.


def arc(version, pages, opening=True):
    more = " 200 - - 0 x.arc" if version == 2 else ""
    about = f"{version} 0 test\n{FIELDS[str(version)]}\n".encode()
    out = f"filedesc://x.arc 0.0.0.0 20200101000000 text/plain{more} {len(about)}\n".encode() + about + b"\n" if opening else b""
    for number, url, payload in pages:
        block = f"HTTP/1.1 200 OK\r\nX-Page-Id: {number}\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload
        out += f"{url} 192.0.2.1 20200102030405 text/html{more} {len(block)}\n".encode() + block + b"\n"
    return out


PAGES = [(1, "http://a/ b", b"same"), (2, "http://b/", b"same"), (3, "http://c/", b""), (4, "http://d/", b"x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n\n" * 9), (5, "http://e/", b"")]


def test_pages_come_back(spark):
    rows = [("one", arc(1, PAGES[:2])), ("two", gzip.compress(arc(2, PAGES[2:]))), ("none", None), ("empty", b"")]
    got = {r["page_id"]: tuple(r)[1:] for r in converted_pages(spark.createDataFrame(rows, "path string, content binary")).collect()}
    empty = "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert {k: (v[0], v[2], v[3]) for k, v in got.items()} == {
        1: (4, "revisit", 2), 2: (4, "response", None), 3: (0, "revisit", 5), 4: (len(PAGES[3][2]), "response", None), 5: (0, "response", None)
    }
    assert got[3][1] == got[5][1] == empty
    assert converted_pages(spark.createDataFrame([], "path string, content binary")).count() == 0


def test_payloads_survive_the_files(spark, tmp_path):
    odd = bytes(range(256)) * 50
    frame = spark.createDataFrame([("x", arc(1, [(1, "http://x/", odd), (2, "http://y/", "é".encode() * 300_000)]))], "path string, content binary")
    records = convert_arcs(frame)
    write_warcs(mark_revisits(records, F.col("uri")), str(tmp_path / "warc"), records_per_file=1)
    back = {r["uri"]: r for r in read_warcs(spark, str(tmp_path / "warc")).collect()}
    assert back["http://x/"]["payload"] == odd and len(back["http://y/"]["payload"]) == 600_000
    assert back["http://x/"]["date"] == "2020-01-02T03:04:05Z"
    assert sorted(r["record_id"] for r in records.collect()) == sorted(r["record_id"] for r in back.values())


def test_each_record_is_a_gzip_member(spark, tmp_path):
    pages = [(i, f"http://{i}/", os.urandom(50) * i) for i in range(1, 12)]
    write_warcs(mark_revisits(convert_arcs(spark.createDataFrame([("x", arc(1, pages))], "path string, content binary")), F.col("uri")), str(tmp_path / "warc"))
    members = []
    for file in (tmp_path / "warc").glob("part-*"):
        rest = file.read_bytes()
        assert unpacked(rest, 7) == gzip.decompress(rest)
        while rest:
            reader = zlib.decompressobj(31)
            members.append(reader.decompress(rest))
            assert reader.eof
            rest = reader.unused_data
    assert len(members) == 11 and all(m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members)
    large = bytes(17 << 20)
    assert gzip.decompress(gzip_member(large) + b"\0") == large


def test_sizes_do_not_rest_on_what_the_server_declared(spark):
    wrong = arc(1, PAGES[:2]).replace(b"Content-Length: 4", b"Content-Length: 9")
    got = {r["page_id"]: (r["payload_bytes"], r["record_type"]) for r in converted_pages(spark.createDataFrame([("x", wrong)], "path string, content binary")).collect()}
    assert got == {1: (4, "revisit"), 2: (4, "response")}


def test_damaged_archives():
    whole = arc(1, PAGES[:2])
    assert [h["URL"] for _, h, _ in arc_records(b"no header\n" + whole)] == ["http://a/ b", "http://b/"]
    assert [len(c) for _, _, c in arc_records(whole[:-3])][1] == [len(c) for _, _, c in arc_records(whole)][1] - 2
    assert [h["URL"] for _, h, _ in arc_records(arc(1, PAGES[:2], opening=False))] == ["http://a/ b", "http://b/"]
    assert [iso_date(x) for x in ("20200102", "202001020304", "soon")] == ["2020-01-02T00:00:00Z", "2020-01-02T03:04:00Z", "1970-01-01T00:00:00Z"]
