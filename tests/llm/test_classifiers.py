"""Held-out accuracy of the two text classifiers on made-up texts."""

import os
import zlib

import pytest
from pyspark.sql import functions as F

from kontor.llm.ratings import graded, rate
from kontor.llm.toxicity import score_toxicity
from tests.llm.helpers import documents, odd_documents, prose


@pytest.fixture
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_quality_grades_are_told_apart(spark):
    kinds = (lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", " | "), lambda t: t.replace(" ", ". "))
    texts = [kinds[i % 3](prose(i, 40)) for i in range(600)]
    ratings = spark.createDataFrame([(i, i % 3) for i in range(300)] + [(301, None), (302, 9)], "doc_id long, grade int")
    rows = {r.doc_id: r for r in rate(documents(spark, texts), ratings).collect()}
    assert len(rows) == 600 and all(0 <= r.expected_grade <= 2 for r in rows.values())
    right = sum(r.accepted == (i % 3 > 0) for i, r in rows.items() if i >= 300)
    assert right >= 0.97 * 300
    assert sum(round(r.expected_grade) == i % 3 for i, r in rows.items() if i >= 300) >= 0.9 * 300


def test_every_grade_of_stored_labels_is_found(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    grades = graded(spark.read.parquet(f"{data_dir}/labels.parquet")).where("grade is not null")
    held_out = F.pmod(F.hash("doc_id"), F.lit(5)) == 0
    found = rate(docs, grades.where(~held_out)).withColumnRenamed("grade", "found").join(grades.where(held_out), "doc_id")
    right = {r.grade: r.right for r in found.groupBy("grade").agg(F.avg((F.col("found") == F.col("grade")).cast("int")).alias("right")).collect()}
    assert right[0] >= 0.9 and right[1] >= 0.7 and right[2] >= 0.95


def test_toxic_texts_are_found_without_their_labels(spark):
    insults = ("idiot", "scum", "moron", "zugrak", "zugrol", "zugrim")  # the last three stand for an unknown language
    texts = [prose(i, 60) + (f" {insults[i // 4 % 6]} " if i % 4 == 0 else " ") + prose(i + 5000, 60) for i in range(1200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1200)], "doc_id long, toxic int")
    rows = score_toxicity(documents(spark, texts), labels).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows) and len(rows) == 1200
    held = [r for r in rows if r.held_out]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.95 * len(held)
    assert all(r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    docs, none = odd_documents(spark), spark.createDataFrame([], "doc_id long, grade int, toxic int")
    few = spark.createDataFrame([(0, 0, 0), (3, 1, 1), (7, None, None), (99, 2, 1)], "doc_id long, grade int, toxic int")
    for ratings in (none, few):
        assert rate(docs, ratings).count() == 12 and score_toxicity(docs, ratings).count() == 12
        assert rate(documents(spark, []), ratings).count() == 0 and score_toxicity(documents(spark, []), ratings).count() == 0
