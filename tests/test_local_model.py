"""The local classifier: held-out quality, identical inputs, score range."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import folder
from tidings.operators import model
from tidings.plans import local_model


def test_holdout_auc_and_identical_inputs(spark):
    ev = local_model.local_model_evaluation(spark, folder("sf0.01")).first()
    assert ev.auc >= 0.70
    assert ev.n_holdout > 0 and 0 <= ev.accuracy <= 1


def test_scores_are_probabilities_and_consistent(spark):
    # Made-up labelled articles: rumour words lean fake.
    rows = [(i, f"rumeur choc {i % 3}" if i % 2 else f"budget vote {i % 3}", "texte", i % 2 == 1) for i in range(80)]
    df = spark.createDataFrame(rows, "row_id long, title string, summary string, is_fake boolean")
    fitted = model.fit(df)
    scored = model.score(fitted, df.select("row_id", "title", "summary"))
    out = scored.collect()
    assert all(0.0 <= r.score <= 1.0 for r in out)
    by_text = scored.groupBy("title", "summary").agg(F.countDistinct("score").alias("k"))
    assert by_text.where(F.col("k") > 1).count() == 0
    assert model.evaluate(scored.join(df.select("row_id", "is_fake"), "row_id")).first().auc > 0.9
