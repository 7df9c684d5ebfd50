"""Category classifier: learn categories from descriptions and predict missing ones.

A Spark ML pipeline: descriptions are normalised (trimmed, lower-cased), split into word tokens
and character trigrams (so scripts without spaces, such as Chinese, still give features), hashed
into a fixed-width vector with IDF weights, and fitted with multinomial naive Bayes, which is
deterministic and trains in one pass over the data.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ..sources.tables import read_table

# The eight labels the classifier learns and predicts.
LABELS = ("Food", "Grocery", "Utilities", "Bank", "Transportation", "Shopping", "Entertainment", "Other")
HOLDOUT_MODULUS = 10


def build_pipeline(num_features: int = 1 << 18) -> Pipeline:
    """Features from the description and a naive Bayes model over the ``label`` column."""
    text = SQLTransformer(statement="SELECT *, lower(regexp_replace(description, '(?U)^\\s+|\\s+$', '')) AS _text FROM __THIS__")
    words = RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[\s\p{Punct}]+", toLowercase=False)
    chars = RegexTokenizer(inputCol="_text", outputCol="_chars", pattern="", toLowercase=False, minTokenLength=1)
    grams = NGram(n=3, inputCol="_chars", outputCol="_grams")
    merge = SQLTransformer(statement="SELECT *, concat(_words, _grams) AS _tokens FROM __THIS__")
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features)
    idf = IDF(inputCol="_tf", outputCol="features")
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.1)
    return Pipeline(stages=[text, words, chars, grams, merge, tf, idf, nb])


def distinct_rows(txn: DataFrame) -> DataFrame:
    """One row per txn_id (rows sharing a txn_id are identical copies)."""
    return txn.select("txn_id", "ledger_id", "description", "category").distinct()


def training_rows(txn: DataFrame) -> DataFrame:
    """Distinct transactions with one of the eight labels, marked holdout when txn_id % 10 == 0."""
    rows = distinct_rows(txn).where(F.col("category").isin(*LABELS))
    return rows.withColumn("holdout", F.pmod(F.col("txn_id"), F.lit(HOLDOUT_MODULUS)) == 0)


def fit(txn: DataFrame) -> tuple[PipelineModel, list[str]]:
    """Fit on labelled non-holdout rows; returns the model and its labels by index."""
    train = training_rows(txn).where(~F.col("holdout")).select("description", "category")
    indexer = StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc").fit(train)
    return build_pipeline().fit(indexer.transform(train)), list(indexer.labels)


def predict(model: PipelineModel, labels: list[str], rows: DataFrame) -> DataFrame:
    """Predicted label and its probability for each row's description."""
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    out = to_label.transform(model.transform(rows))
    return out.withColumn("confidence", F.array_max(vector_to_array("probability")))


def classify(txn: DataFrame, model_path: str | None = None) -> tuple[DataFrame, PipelineModel]:
    """Fit on labelled non-holdout rows; predict rows without a category and the holdout rows."""
    model, labels = fit(txn)
    if model_path:
        model.write().save(os.path.join(model_path, "pipeline"))
        names = txn.sparkSession.createDataFrame(list(enumerate(labels)), "index int, label string")
        names.write.parquet(os.path.join(model_path, "labels"))
    distinct = distinct_rows(txn)
    unlabelled = distinct.where(F.col("category").isNull()).select("txn_id", "ledger_id", "description",
                                                                      F.lit(False).alias("holdout"), F.lit(None).cast("string").alias("_truth"))
    held = training_rows(txn).where("holdout").select("txn_id", "ledger_id", "description", "holdout",
                                                      F.col("category").alias("_truth"))
    scored = predict(model, labels, unlabelled.unionByName(held))
    return scored.select("txn_id", "ledger_id", "holdout", "predicted", "confidence", "_truth"), model


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Share of holdout rows whose prediction equals the stored category."""
    held = predictions.where("holdout")
    return held.agg(F.count(F.lit(1)).alias("holdout_rows"),
                    F.avg((F.col("predicted") == F.col("_truth")).cast("double")).alias("accuracy"))


def run_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save the model in a new run folder, record holdout accuracy beside it, and predict."""
    from ..plans.storage import new_run_folder, source_table_path
    run = new_run_folder(source_table_path(spark, data_dir, "category-classifier"))
    predictions, _ = classify(read_table(spark, data_dir, "ledger_txn"), os.path.join(run, "model"))
    predictions = predictions.persist()
    holdout_accuracy(predictions).write.mode("errorifexists").parquet(os.path.join(run, "holdout_accuracy"))
    return predictions.drop("_truth")
