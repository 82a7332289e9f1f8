"""A local text classifier as an offline labelling backend.

Trained on stored labels, it scores the model input (``title. summary``)
with a Spark ML pipeline: Unicode-aware tokens, hashed term features and a
logistic regression.  Hashing keeps the feature space fixed (no vocabulary
pass, no driver-side dictionary), and the regression trains with distributed
tree aggregation, so the same code fits a few thousand rows or the whole
history.  It does not reproduce the external model's labels.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions import text


def with_model_input(df: DataFrame) -> DataFrame:
    return df.withColumn("model_input", text.model_input())


def pipeline(num_features: int = 1 << 16, reg: float = 0.02, max_iter: int = 25) -> Pipeline:
    tokens = RegexTokenizer(
        inputCol="model_input", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True, minTokenLength=1
    )
    bigrams = NGram(n=2, inputCol="tokens", outputCol="bigrams")
    both = SQLTransformer(statement="SELECT *, concat(tokens, bigrams) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features, binary=True)
    idf = IDF(inputCol="tf", outputCol="features")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, maxIter=max_iter
    )
    return Pipeline(stages=[tokens, bigrams, both, tf, idf, lr])


def fit(labelled: DataFrame, **kw) -> PipelineModel:
    """Fit on rows with a non-null ``is_fake``; features come from the model input only."""
    train = with_model_input(labelled.where(F.col("is_fake").isNotNull())).select(
        "model_input", F.col("is_fake").cast("double").alias("label")
    )
    return pipeline(**kw).fit(train)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``score`` (estimated chance of fake, in [0, 1]) and ``predicted`` (score >= 0.5)."""
    scored = model.transform(with_model_input(df))
    out = scored.withColumn("score", vector_to_array("probability")[1])
    keep = [c for c in df.columns] + ["score"]
    return out.select(*keep).withColumn("predicted", F.col("score") >= 0.5)


def evaluate(scored: DataFrame) -> DataFrame:
    """One row: rows, fake rows, ROC AUC and accuracy of ``score``/``predicted`` against ``is_fake``."""
    labelled = scored.where(F.col("is_fake").isNotNull()).withColumn("label", F.col("is_fake").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    value = auc.evaluate(labelled)
    return labelled.agg(
        F.count(F.lit(1)).alias("n_holdout"),
        F.count_if(F.col("is_fake")).alias("n_fake"),
        F.lit(float(value)).alias("auc"),
        F.avg((F.col("predicted") == F.col("is_fake")).cast("double")).alias("accuracy"),
    )
