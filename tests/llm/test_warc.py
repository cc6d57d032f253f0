import hashlib
import io

from cohortflow.llm.warc import parse_records, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, extra string"


def test_round_trip(spark, tmp_path):
    # Made-up pages; some hold what looks like the end or start of a record.
    long = "é" * 500
    tricky = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" + "b" * 1000 + "\r\n\r\n"
    html = {1: long, 2: long, 9: long, 3: tricky, 4: tricky, 5: None, 6: "", 7: "short", 8: "short", 10: "\x00  x"}
    rows = [(k, None if k == 2 else f"http://h/{k} a\nb", v, "x") for k, v in html.items()]
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), path, file_bytes=4000)
    records = {r.page_id: r for r in read_archives(spark, path).collect()}
    assert sorted(records) == sorted(html)
    for k, text in html.items():
        r = records[k]
        assert r.payload_digest == hashlib.sha1((text or "").encode()).hexdigest()
        assert r.url == (None if k == 2 else f"http://h/{k}%20a%20b")
        original = {1: 9, 2: 9, 3: 4}.get(k)
        assert (r.record_type, r.refers_to) == (("revisit", original) if original else ("response", None))
        assert r.html == (None if original else text or "")


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_records_are_cut_by_length():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 6\r\n\r\n\r\n\r\nab\r\n\r\n"
    assert [block for _, block in parse_records(io.BytesIO(record * 2))] == [b"\r\n\r\nab"] * 2
