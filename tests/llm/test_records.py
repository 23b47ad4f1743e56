"""Chat formatting and archive conversion as exact round trips."""

from __future__ import annotations

import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from carelens.llm import archives, chat


def test_chats_read_back_as_given(spark):
    # Made up for the test: texts that hold, break or nearly hold the template's marks.
    parts = [*chat.CONTROL_STRINGS, "\\", "<", "[", "|", "\n", "ok", "$1", "<\\/s>"]
    draw = random.Random(9)
    rows = [
        (c, t, draw.choice(["user", "assistant", "tool\n", None]), draw.choice([None, "".join(draw.choices(parts, k=6))]))
        for c in [None, *range(60)]
        for t in range(draw.randint(1, 6))
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = chat.canonical_turns(chat.gather_messages(table))
    made = turns.select("conv_id", chat.format_turns(F.col("turns")).alias("c")).select("conv_id", "c.*")
    back = made.select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    assert back.count() == 61
    for row in back.collect():
        given = [(role or "", text or "") for c, _, role, text in rows if c == row.conv_id]
        assert [tuple(turn) for turn in row.turns] == given
        assert row.loss == "".join(text for role, text in given if role == "assistant")


def test_layouts_are_told_by_their_fields(spark):
    records = [
        '{"prompt": "a", "response": "b", "text": 5}',
        '{"instruction": "a", "output": "b"}',
        '{"instruction": "a", "input": "c", "output": "b"}',
        '{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}',
        '{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": null}]}',
        '{"other": 1}',
    ]
    schema = (
        "prompt string, response string, text int, instruction string, input string, output string, other int, "
        "conversations array<struct<`from`:string,value:string>>, messages array<struct<role:string,content:string>>"
    )
    table = spark.createDataFrame([(r,) for r in records], "record string").select(F.from_json("record", schema).alias("r"))
    found = [row.turns and [tuple(t) for t in row.turns] for row in chat.canonical_turns(table.select("r.*")).collect()]
    both = [("user", "a"), ("assistant", "b")]
    assert found == [both, both, [("user", "a\n\nc"), ("assistant", "b")], both, [("user", "a"), ("assistant", "")], None]


def test_the_richest_layout_of_a_record_is_taken(spark):
    # Made up for the test.
    schema = "prompt string, response string, messages array<struct<role:string,content:string>>"
    rows = [("a", None, [("user", "a"), ("assistant", "b")]), ("a", "c", [("user", "a")]), ("a", "c", None), ("a", None, None)]
    found = chat.canonical_turns(spark.createDataFrame(rows, schema)).select("layout", F.size("turns")).collect()
    assert [tuple(row) for row in found[:3]] == [("messages", 2), ("messages", 1), ("prompt and response", 2)]
    assert found[3].layout is None


def arc_file(version: int, pages: list[tuple[str, bytes]]) -> bytes:
    """An ARC file, made up for the test."""
    more = {1: b"", 2: b"200 - - 0 a.arc "}[version]
    names = {1: b"", 2: b"Result-code Checksum Location Offset Filename "}[version]
    block = b"%d 0 test\nURL IP-address Archive-date Content-type " % version + names + b"Archive-length\n"
    lines = [b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain %s%d\n%s" % (more, len(block), block)]
    lines += [b"%s 192.0.2.1 20010203040506 text/html %s%d\n%s" % (url.encode(), more, len(p), p) for url, p in pages]
    return b"\n".join(lines) + b"\n"


def test_archives_keep_every_payload(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nX-Id: %d\r\n\r\n"
    bodies = [b"\xff\xfe latin \r\n\r\nWARC/1.1\r\n" * 9, b"short", b"", b"same " * 40, b"same " * 40, b"same " * 40]
    pages = [(f"http://example.org/{i}", http % i + body) for i, body in enumerate(bodies)]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one.arc").write_bytes(arc_file(1, pages[:4]))
    (tmp_path / "arc" / "two.arc.gz").write_bytes(gzip.compress(arc_file(2, pages[4:] + [("dns:example.org", b"192.0.2.1")])))
    order = F.regexp_extract("http_header", r"X-Id: (\d+)", 1).try_cast("int")
    archives.convert_arc_to_warc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc", order=order)
    records = archives.read_warc(spark, f"{tmp_path}/warc")
    found = {row.http_header[-1:]: row for row in archives.payload_summary(records).collect()}
    assert found[""].warc_type == "resource" and len(found) == 7
    for i, body in enumerate(bodies):
        row = found[str(i)]
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert row.refers_to == (found["3"].record_id if i > 3 else None)
    first = records.where("target_uri = 'http://example.org/0'").first()
    assert (first.warc_date, bytes(first.payload)) == ("2001-02-03T04:05:06Z", bodies[0])


def test_headers_may_end_their_lines_with_lf_alone():
    # Made up for the test.
    page = b"HTTP/1.0 200 OK\nServer: a\n\n<p>one</p>\r\n\r\n<p>two</p>"
    [record] = archives.arc_records("a.arc", arc_file(1, [("http://example.org/", page)]))
    assert record[5:7] == ("HTTP/1.0 200 OK\nServer: a", b"<p>one</p>\r\n\r\n<p>two</p>")


def test_a_cut_archive_is_an_error():
    whole = arc_file(1, [("http://example.org/", b"HTTP/1.1 200 OK\r\n\r\nbody")])
    with pytest.raises(ValueError, match="broken record"):
        list(archives.arc_records("a.arc", whole[:-5]))
