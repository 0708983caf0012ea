import base64
import gzip
import hashlib

from clickwise.llm import warc
from clickwise.session import run_output_dir


def test_round_trip(spark):
    rows = [(5, "http://a/x y\n", "<p>é</p>"), (2, None, None), (9, "http://b", "<p>é</p>"), (7, "http://c", ""),
            (11, "http://d", "\r\n\r\n" + "z" * 9_000_000), (12, "http://e", "\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    folder = run_output_dir(spark, "test-archives")
    index = warc.write_archives(pages, folder)
    got = {r.id: r for r in warc.read_records(index, folder).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        payload = (html or "").encode()
        first = min(i for i, _, h in rows if (h or "") == (html or ""))
        r = got[page]
        assert (r.payload_bytes, r.payload_digest) == (
            len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first == page else ("revisit", first))
        assert r.payload == (payload if first == page else None)
    one = warc.read_records(index.where("id = 9"), folder).collect()
    assert [r.id for r in one] == [9]
    system, path = warc.open_folder(folder)
    entry = index.where("id = 5").first()
    with system.open_input_stream(f"{path}/{entry.file}", compression=None) as file:
        assert b"WARC-Type: response" in gzip.decompress(file.read())


def test_repeated_page_ids(spark):
    rows = [(3, "a"), (3, "b"), (3, "b"), (5, "b"), (6, "a"), (None, "b")]
    pages = spark.createDataFrame([(i, None, t) for i, t in rows], "page_id bigint, url string, html string")
    folder = run_output_dir(spark, "test-archives")
    got = warc.read_records(warc.write_archives(pages, folder), folder).collect()
    assert sorted((r.id, r.record_type, r.payload or b"") for r in got) == [
        (3, "response", b"a"), (3, "response", b"b"), (3, "response", b"b"), (5, "revisit", b""), (6, "revisit", b"")]


def test_folder_names_of_spark(tmp_path):
    assert warc._uri("s3a://bucket/pages") == "s3://bucket/pages"
    assert warc.open_folder(f"file:{tmp_path}")[1] == warc.open_folder(str(tmp_path))[1] == str(tmp_path)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    folder = run_output_dir(spark, "test-archives")
    assert warc.read_records(warc.write_archives(pages, folder), folder).count() == 0
