"""Institution type from name and country, learned with Spark ML and applied where the type is missing.

Features are the name's lower-cased words, the character bigrams of its CJK
characters (scripts written without spaces still share pieces such as the
word for university) and the country code, hashed into one sparse vector.  A
multinomial naive Bayes model is trained in one distributed aggregation pass,
so training cost grows linearly with the labelled rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflat.functions.norm import clean_code, clean_label
from snapflat.plans.common import current_institutions_with
from snapflat.session import fresh_dir

# The eight institution types a document may carry.
INSTITUTION_TYPES = ("education", "healthcare", "company", "government", "nonprofit", "facility", "archive", "other")


def _tokens(name: F.Column, country: F.Column) -> F.Column:
    low = F.lower(F.coalesce(name, F.lit("")))
    words = F.filter(F.split(low, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    cjk = F.regexp_replace(low, r"[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}]", "")
    bigrams = F.filter(F.transform(F.sequence(F.lit(1), F.greatest(F.length(cjk) - 1, F.lit(1))),
                                   lambda i: F.substring(cjk, i, 2)), lambda g: F.length(g) > 0)
    bigrams = F.transform(bigrams, lambda g: F.concat(F.lit("#"), g))
    cc = F.array(F.concat(F.lit("cc="), F.coalesce(clean_code(country), F.lit("none"))))
    return F.concat(words, bigrams, cc)


def _held_out(key: F.Column) -> F.Column:
    return key.rlike("[37]$")


def labelled_sets(spark: SparkSession, base: str) -> DataFrame:
    """Current institutions with ``label`` (null when unusable), ``tokens`` and ``set``."""
    cur = current_institutions_with(spark, base, [])
    label = clean_label("type")
    rows = cur.select("institution_key", F.when(label.isin(*INSTITUTION_TYPES), label).alias("label"),
                      _tokens(F.col("display_name"), F.col("country_code")).alias("tokens"))
    set_name = F.when(F.col("label").isNull(), "unlabelled").when(_held_out(F.col("institution_key")), "heldout") \
        .otherwise("train")
    return rows.withColumn("set", set_name)


def train(labelled: DataFrame):
    """Fit the feature hashing and naive Bayes pipeline on the training rows only."""
    indexer = StringIndexer(inputCol="label", outputCol="y", handleInvalid="skip")
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 18)
    nb = NaiveBayes(featuresCol="features", labelCol="y", smoothing=0.5, modelType="multinomial")
    model = Pipeline(stages=[indexer, tf, nb]).fit(labelled.where(F.col("set") == "train"))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=model.stages[0].labels)
    return model, to_label


def predict(model, to_label, rows: DataFrame) -> DataFrame:
    return to_label.transform(model.stages[2].transform(model.stages[1].transform(rows)))


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    held = predictions.where(F.col("set") == "heldout")
    return held.agg(F.avg((F.col("predicted_type") == F.col("label")).cast("double")).alias("accuracy"),
                    F.count(F.lit(1)).alias("rows"))


def institution_type_classifier(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Predicted type for every held-out and unlabelled current institution.

    Writes the predictions and the held-out accuracy below ``out_dir`` (a
    fresh folder of the shared working folder by default) and returns the
    written predictions.
    """
    rows = labelled_sets(spark, base).cache()
    model, to_label = train(rows)
    scored = predict(model, to_label, rows.where(F.col("set") != "train"))
    out = out_dir or fresh_dir(spark, "type-classifier")
    scored.select("institution_key", "predicted_type", "set", "label").write.mode("overwrite").parquet(f"{out}/predictions")
    saved = spark.read.parquet(f"{out}/predictions")
    held_out_accuracy(saved).write.mode("overwrite").parquet(f"{out}/heldout_accuracy")
    report = spark.read.parquet(f"{out}/heldout_accuracy").collect()[0]
    print(f"type classifier: held-out accuracy {report.accuracy:.4f} over {report.rows} institutions")
    return saved.select("institution_key", "predicted_type", "set")
