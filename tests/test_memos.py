"""Notes are cut from memo files exactly where the records point."""

import struct

from kontor.plans.memos import memo_notes

FILES = "path string, size bigint, content binary"


def table_with_memo(pointers):
    """A DBF file with a text and a memo field, made up for the test."""
    fields = b"".join(name.ljust(11, b"\0") + kind + b"\0" * 4 + bytes([10, 0]) + b"\0" * 14
                      for name, kind in ((b"NAME", b"C"), (b"NOTIZ", b"M")))
    records = b"".join(b" " + b"x".ljust(10) + p.rjust(10) for p in pointers)
    head = b"\x83\x18\x01\x01" + struct.pack("<IHH", len(pointers), 32 + len(fields) + 1, 21) + b"\0" * 20
    return head + fields + b"\r" + records


def notes(spark, pointers, memos, path="/s/F01/A.dbf"):
    content = table_with_memo(pointers)
    files = spark.createDataFrame([(path, len(content), content)], FILES)
    rows = memo_notes(files, spark.createDataFrame(memos, "path string, content binary")).collect()
    return {r["rec_no"]: (r["field"], r["block"], r["status"], r["text"]) for r in rows}


def test_notes_span_blocks_and_keep_spaces(spark):
    memo = (b"\0" * 512 + b" Gr\x81n \r\n\x1a".ljust(512, b"\0") + b"a" * 700 + b"\x1a" + b"\0" * 323
            + b"\x1a" + b"\0" * 511 + b"open end")
    got = notes(spark, [b"1", b"2", b"3", b"4", b"5", b"6", b"0", b"", b"x1", b"2"], [("/s/F01/A.DBT", memo)])
    assert got == {
        1: ("NOTIZ", 1, "ok", " Grün \r\n"),
        2: ("NOTIZ", 2, "ok", "a" * 700),
        3: ("NOTIZ", 3, "ok", "a" * 188),
        4: ("NOTIZ", 4, "ok", ""),
        5: ("NOTIZ", 5, "ok", "open end"),
        6: ("NOTIZ", 6, "bad_block", None),
        7: ("NOTIZ", 0, "bad_block", None),
        9: ("NOTIZ", None, "bad_block", None),
        10: ("NOTIZ", 2, "ok", "a" * 700),
    }


def test_first_of_several_memo_files_and_none(spark):
    memos = [("/s/F01/A.dbt", b"\0" * 512 + b"second\x1a"), ("/s/F01/A.DBT", b"\0" * 512 + b"first\x1a")]
    assert notes(spark, [b"1"], memos)[1][3] == "first"
    assert notes(spark, [b"1"], memos, "/s/F02/A.dbf")[1] == ("NOTIZ", 1, "no_file", None)
