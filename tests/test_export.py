"""Publishing one code page 850 file per land: content, order, and a land that
cannot be encoded keeping its previous file."""

import os

from kontor.plans import export
from kontor.sources import csv850
from kontor.sources.csv850 import publish_per_group
from tests.oracle import assert_same


def _lines_of(path):
    with open(path, "rb") as fh:
        text = fh.read().decode("cp850")
    assert text.endswith("\r\n")
    return text[:-2].split("\r\n")


def test_export_lines_are_complete_and_numbered_from_one(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        lines = export.invoice_export_csv(spark, data_dir)
        assert_same(lines.select("land", "text"), data_dir, export.INVOICE_EXPORT_TEXT_SQL)
        numbers = {}
        for r in lines.collect():
            numbers.setdefault(r.land, []).append(r.line_no)
            assert (r.line_no == 1) == (r.text == export.header_line(export.EXPORT_COLUMNS))
        assert all(sorted(found) == list(range(1, len(found) + 1)) for found in numbers.values())


def test_published_files_hold_the_export_lines_in_order(spark, small_dir, tmp_path):
    out = str(tmp_path)
    lines = export.invoice_export_csv(spark, small_dir)
    status = {r.land: r for r in publish_per_group(lines, out).collect()}
    expected = {}
    for r in lines.collect():
        expected.setdefault(r.land, []).append((r.line_no, r.text))
    assert set(status) == set(expected)
    for land, rows in expected.items():
        assert status[land].status == "written" and status[land].lines == len(rows)
        want = [t for _, t in sorted(rows)]
        # Texts with a line break inside a quoted field span several physical lines.
        assert _lines_of(os.path.join(out, f"{land}.csv")) == "\r\n".join(want).split("\r\n")
        assert os.path.getsize(os.path.join(out, f"{land}.csv")) == status[land].bytes


def test_unencodable_land_fails_and_keeps_its_file(spark, tmp_path):
    out = str(tmp_path)
    with open(os.path.join(out, "F02.csv"), "wb") as fh:
        fh.write(b"old\r\n")
    # Made-up lines for the test; the euro sign has no code page 850 byte.
    rows = [("F01", i, f"a;{i}") for i in range(1, 40)] + [("F02", 1, "x"), ("F02", 2, "price € 5")]
    df = spark.createDataFrame(rows, "land string, line_no bigint, text string")
    status = {r.land: r for r in publish_per_group(df, out).collect()}
    assert status["F01"].status == "written" and status["F02"].status == "failed"
    assert "€" in status["F02"].error
    assert _lines_of(os.path.join(out, "F01.csv")) == [f"a;{i}" for i in range(1, 40)]
    with open(os.path.join(out, "F02.csv"), "rb") as fh:
        assert fh.read() == b"old\r\n"
    # A local file system keeps checksums beside its files.
    assert sorted(f for f in os.listdir(out) if not f.endswith(".crc")) == ["F01.csv", "F02.csv"]
    # A second run replaces the file.
    publish_per_group(df.where("land = 'F01' AND line_no < 3"), out).collect()
    assert _lines_of(os.path.join(out, "F01.csv")) == ["a;1", "a;2"]


def test_parts_are_joined_in_order():
    class System:
        def concat(self, first, rest):
            self.joined = [first, *rest]

    class Gateway:
        class jvm:
            class org:
                class apache:
                    class hadoop:
                        class fs:
                            Path = str

        @staticmethod
        def new_array(kind, n):
            return [None] * n

    system = System()
    assert csv850._joined(system, ["a"], Gateway) == "a" and not hasattr(system, "joined")
    assert csv850._joined(system, ["a", "b", "c"], Gateway) == "a" and system.joined == ["a", "b", "c"]
