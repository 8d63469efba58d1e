"""The additive quality model: held-out accuracy, what its tables can express, and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from devpulse.llm.additive import MEASURES, AdditiveModel, QualityClassifier, measures
from devpulse.llm.queries import quality_scores
from tests.llm.cases import ODD_TEXTS, odd_rows, table


def test_held_out_accuracy(spark, mid_dir):
    labels = spark.read.parquet(os.path.join(mid_dir, "labels.parquet"))
    found = quality_scores(spark, mid_dir)
    assert found.count() == spark.read.parquet(os.path.join(mid_dir, "documents.parquet")).count()
    held = found.where("held_out").join(labels, "doc_id").toPandas()
    assert len(held) > 50 and (held["predicted"] == held["quality"]).mean() > 0.95
    assert held["score"].between(0, 1).all()


def test_tables_learn_steps_and_pairs():
    rng = np.random.default_rng(3)
    x = rng.random((4_000, len(MEASURES)))
    step = (np.abs(x[:, 0] - 0.5) < 0.2).astype(float)
    odd = ((x[:, 1] > 0.5) ^ (x[:, 2] > 0.5)).astype(float)  # neither measure tells anything alone
    for y, pair in ((step, None), (odd, (1, 2))):
        model = AdditiveModel.fit(x[:3_000], y[:3_000])
        assert ((model.score(x[3_000:]) > 0.5) == y[3_000:]).mean() > 0.95
        assert pair is None or model.pairs[0] == pair


def test_measures_of_known_texts():
    found = dict(zip(MEASURES, measures(pa.array(["x", "It IT it it\n#1, é!", None]))[1]))
    assert np.isclose(found["words"], np.log1p(6)) and np.isclose(found["distinct_words"], 5 / 6)
    assert np.isclose([found[m] * 18 for m in ("capitals", "digits", "symbols", "exclamations", "foreign", "lines")], [3, 1, 1, 1, 1, 1]).all()
    assert np.isclose([found[m] * 6 for m in ("stutter", "commas", "sentence_ends")], [1, 1, 1]).all()
    assert np.isfinite(measures(pa.array(ODD_TEXTS))).all()


def test_odd_rows_and_labels(spark):
    docs = odd_rows(spark)
    labels = spark.createDataFrame([(3, 1), (5, 0), (5, 1), (None, 1), (7, None), (77, 0)], "doc_id long, quality int")
    for some in (labels, labels.where("quality = 1"), labels.where("false")):
        scores = [r.s for r in docs.select(QualityClassifier.learn(docs, some).score(F.col("text")).alias("s")).collect()]
        assert len(scores) == len(ODD_TEXTS) + 1 and all(0 <= s <= 1 for s in scores)
    assert QualityClassifier.learn(table(spark, []), labels).score(F.col("text")) is not None
