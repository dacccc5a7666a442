"""Change files against the sender's manifest, with checksums computed apart."""

import datetime as dt
import zlib
from decimal import Decimal

from kontor.plans.acceptance import check_files, write_checked
from kontor.sources.tables import SCHEMAS

NOON = dt.datetime(2024, 5, 1, 12)


def change(change_id, file_name, name="Müller", value="7.50"):
    return (change_id, file_name, NOON, "F01", "0001", change_id, NOON, "U", name, None, "Ulm", None,
            value and Decimal(value))


def crc(change_id, name="Müller", value="7.50"):
    return zlib.crc32(f"{change_id};{change_id};U;F01;0001;{name};;Ulm;;{value}".encode())


def frames(spark):
    changes = [change(1, "good"), change(1, "good"), change(2, "good", value=None), change(3, "short"),
               change(4, "long"), change(5, "long"), change(6, "bent"), change(7, "stray")]
    manifest = [("good", 2, crc(1) + crc(2, value="")), ("short", 2, 0), ("long", 1, crc(4)), ("bent", 1, crc(6) + 1),
                ("absent", 3, 9), ("empty", 0, 0)]
    return (spark.createDataFrame(changes, SCHEMAS["change_records"]),
            spark.createDataFrame(manifest, SCHEMAS["change_manifest"]))


def test_every_status(spark):
    got = {r["file_name"]: tuple(r)[1:] for r in check_files(*frames(spark)).collect()}
    assert got == {
        "good": (2, 2, "complete"), "short": (2, 1, "incomplete"), "long": (1, 2, "excess"),
        "bent": (1, 1, "damaged"), "stray": (None, 1, "unannounced"), "absent": (3, 0, "missing"),
        "empty": (0, 0, "complete"),
    }


def test_only_complete_files_pass(spark, tmp_path):
    changes, manifest = frames(spark)
    write_checked(changes, check_files(changes, manifest), f"{tmp_path}/passed", f"{tmp_path}/held")
    passed, held = spark.read.parquet(f"{tmp_path}/passed"), spark.read.parquet(f"{tmp_path}/held")
    assert sorted(r["change_id"] for r in passed.collect()) == [1, 1, 2]
    assert {(r["change_id"], r["status"]) for r in held.collect()} == {
        (3, "incomplete"), (4, "excess"), (5, "excess"), (6, "damaged"), (7, "unannounced")}
