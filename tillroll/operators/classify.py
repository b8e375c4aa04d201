"""Filling in missing item categories from the printed description.

Printed descriptions are short, abbreviated and repeat across receipts, so
the strongest signal is the label most often seen with the same exact
description.  Descriptions never seen in training fall back to a
multinomial naive Bayes model over description words, trained with Spark ML
(word counts per label are one distributed aggregation).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import normalize_label


def labelled_items(items: DataFrame) -> DataFrame:
    """Items with ``label`` (trimmed, lower-cased category; NULL when the
    category is missing or blank) and ``holdout``: labelled rows whose
    receipt id ends in 0 or 1, kept out of training."""
    label = normalize_label("category")
    holdout = F.coalesce(F.lower(F.col("rewards_receipt_id")).rlike("[01]$"), F.lit(False))
    return items.select(
        "receipt_description",
        "category",
        F.when(label != "", label).alias("label"),
        holdout.alias("holdout"),
    )


def train_description_model(training: DataFrame, num_features: int = 1 << 16):
    """Fit the word model on ``(receipt_description, label)`` rows.

    Returns a pipeline model that adds ``word_label`` to rows holding a
    ``receipt_description``.
    """
    indexer = StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="skip").fit(training)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="receipt_description", outputCol="_words", pattern="[^A-Za-z0-9&]+"),
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=num_features),
        NaiveBayes(featuresCol="_features", labelCol="label_index", predictionCol="_prediction",
                   modelType="multinomial", smoothing=0.5),
        IndexToString(inputCol="_prediction", outputCol="word_label", labels=indexer.labels),
    ])
    return pipeline.fit(indexer.transform(training))


def category_predictions(items: DataFrame) -> DataFrame:
    """``(receipt_description, predicted)`` for every distinct description
    on a holdout row or on a row without a category.

    The same description always gets the same prediction, one of the labels
    seen in training.
    """
    rows = labelled_items(items).where(F.col("receipt_description").isNotNull())
    training = rows.where(F.col("label").isNotNull() & ~F.col("holdout"))
    # Most frequent training label per exact description; ties go to the
    # greater label so the choice is stable.
    seen = (
        training.groupBy("receipt_description", "label")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("receipt_description")
        .agg(F.max(F.struct(F.col("n"), F.col("label"))).alias("best"))
    )
    wanted = (
        rows.where((F.col("label").isNotNull() & F.col("holdout")) | F.col("category").isNull())
        .select("receipt_description")
        .distinct()
    )
    model = train_description_model(training.select("receipt_description", "label"))
    by_words = model.transform(wanted).select("receipt_description", "word_label")
    return by_words.join(seen, "receipt_description", "left").select(
        "receipt_description", F.coalesce(F.col("best.label"), F.col("word_label")).alias("predicted")
    )
