"""The learned models: hold-out quality and well-formed predictions."""

import os

from pyspark.sql import functions as F

from kontor.plans import models
from kontor.plans.invoice import article_dim, invoice_facts
from kontor.sources.tables import read_table


def _dir(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_group_model_holdout_accuracy_at_least_sixty_percent(spark):
    row = models.article_group_classifier_holdout(spark, _dir("sf0.01")).collect()[0]
    assert row.held_out > 50
    assert row.accuracy >= 0.6


def test_group_proposals_cover_every_target_once(spark):
    d = _dir("sf0.01")
    dim = article_dim(read_table(spark, d, "articles"), read_table(spark, d, "product_groups"))
    known = dim.where(F.col("WG").isNotNull() & F.col("WG_NAME").isNotNull())
    targets = {r.ART_NR for r in dim.subtract(known).collect()}
    labels = {r.WG for r in known.select("WG").distinct().collect()}
    got = models.article_group_classifier(spark, d).collect()
    assert sorted(r.ART_NR for r in got) == sorted(targets)
    assert all(r.predicted_wg in labels and 0.0 <= r.confidence <= 1.0 for r in got)


def test_return_model_scores_every_sold_line(spark):
    d = _dir("sf0.001")
    scored = models.return_risk_model(spark, d)
    sold = invoice_facts(spark, d).where(F.col("MENGE").isNotNull() & (F.col("MENGE") != 0))
    assert scored.count() == sold.count()
    bad = scored.where(~F.col("return_probability").between(0.0, 1.0) | F.col("return_probability").isNull())
    assert bad.count() == 0


def test_return_model_beats_chance_on_held_out_invoices(spark):
    row = models.return_risk_holdout(spark, _dir("sf0.01")).collect()[0]
    assert row.held_out > 1000 and row.auc > 0.55
