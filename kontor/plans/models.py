"""Learned models with Spark ML: product-group proposals and return risk.

Both models train with Spark ML's distributed estimators on features built
from Catalyst expressions; nothing is collected to the driver but the fitted
coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.operators.similarity import token_set
from kontor.plans.invoice import article_dim, invoice_facts
from kontor.plans.sketches import article_texts
from kontor.session import materialize
from kontor.sources.tables import read_table

# Hashed feature space of the group model; descriptions use a small
# vocabulary, so 4096 buckets keep collisions rare while the multinomial
# model stays small (groups x buckets coefficients).
HASH_FEATURES = 1 << 12


def description_features(text: F.Column) -> F.Column:
    """Word tokens plus every pair of tokens of a description.

    Product groups depend on combinations (the same garment in different
    materials belongs to different groups), which a bag of single words
    cannot express; token pairs make those combinations features.
    """
    toks = token_set(text)
    pairs = F.flatten(F.transform(
        toks, lambda x, i: F.transform(F.slice(toks, i + 2, F.size(toks)), lambda y: F.concat(x, F.lit("|"), y))))
    return F.concat(toks, pairs)


def _group_examples(spark: SparkSession, data_dir: str):
    articles = read_table(spark, data_dir, "articles")
    dim = article_dim(articles, read_table(spark, data_dir, "product_groups"))
    texts = article_texts(articles)
    rows = dim.join(texts, "ART_NR", "left").withColumn("words", description_features(F.coalesce("BEZEICHNG", F.lit(""))))
    known = F.col("WG").isNotNull() & F.col("WG_NAME").isNotNull()
    return rows.where(known), rows.where(~known)


def _group_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="WG", outputCol="label", handleInvalid="skip"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=HASH_FEATURES, binary=True),
        LogisticRegression(maxIter=30, regParam=0.01, family="multinomial"),
    ])


def _predict_groups(model, df: DataFrame) -> DataFrame:
    """Score with the fitted features and classifier; the label indexer is
    left out, so rows without a (known) group are scored, not skipped."""
    labels = model.stages[0].labelsArray[0]
    scored = PipelineModel(model.stages[1:]).transform(df)
    scored = IndexToString(inputCol="prediction", outputCol="predicted_wg", labels=labels).transform(scored)
    return scored.withColumn("confidence", F.array_max(vector_to_array("probability")))


def article_group_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed product group (and confidence) for articles without a known group."""
    labelled, targets = _group_examples(spark, data_dir)
    model = _group_pipeline().fit(labelled)
    return _predict_groups(model, targets).select("ART_NR", "predicted_wg", "confidence")


def article_group_classifier_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out check of the group model: trained without articles ending in '0',
    scored on them. One row: held_out, correct, accuracy."""
    labelled, _ = _group_examples(spark, data_dir)
    held = F.col("ART_NR").endswith("0")
    model = _group_pipeline().fit(labelled.where(~held))
    scored = _predict_groups(model, labelled.where(held))
    return scored.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.sum((F.col("predicted_wg") == F.col("WG")).cast("int")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("held_out"))


RISK_CATEGORICAL = ["land", "WG", "GROESSE", "FARBE"]


def _risk_frame(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("MENGE").isNotNull() & (F.col("MENGE") != 0)).select(
        "land", "RECHNUNG", "ART_NR", "WG", "GROESSE", "FARBE", "PREIS",
        *[F.coalesce(F.col(c), F.lit("?")).alias("_" + c) for c in RISK_CATEGORICAL],
        F.log1p(F.abs(F.coalesce(F.col("PREIS"), F.lit(0))).cast("double")).alias("_price"),
        F.col("RETOUREART").isNotNull().cast("double").alias("label"),
    )


def _risk_pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=["_" + c for c in RISK_CATEGORICAL],
                            outputCols=["_i" + c for c in RISK_CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["_i" + c for c in RISK_CATEGORICAL],
                            outputCols=["_v" + c for c in RISK_CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["_v" + c for c in RISK_CATEGORICAL] + ["_price"], outputCol="features")
    return Pipeline(stages=[indexer, encoder, assembler,
                            LogisticRegression(maxIter=50, regParam=0.001, elasticNetParam=0.0)])


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of return for every sold fact line, from group, size, colour,
    price and land (logistic regression on one-hot features)."""
    data = materialize(_risk_frame(invoice_facts(spark, data_dir)), "return-risk")
    model = _risk_pipeline().fit(data)
    scored = model.transform(data)
    return scored.select("land", "RECHNUNG", "ART_NR", "WG", "GROESSE", "FARBE", "PREIS",
                         F.col("label").cast("boolean").alias("returned"),
                         vector_to_array("probability")[1].alias("return_probability"))


def return_risk_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the return model on invoices held out by hash."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = materialize(_risk_frame(invoice_facts(spark, data_dir)), "return-risk")
    held = (F.abs(F.xxhash64("land", "RECHNUNG")) % 5) == 0
    model = _risk_pipeline().fit(data.where(~held))
    scored = model.transform(data.where(held))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    base = data.where(held).agg(F.avg("label").alias("return_rate"), F.count(F.lit(1)).alias("held_out"))
    return base.withColumn("auc", F.lit(auc))
