"""Learn to predict a report's seriousness from its drugs, reactions, age, sex
and country, with the analysis rows as training data.

Examples are report rows: the warehouse rows of a report are grouped into the
sets of its drug names and reaction terms (bounded by the size of one report).
Reports labelled 'Unknown' are left out of training and scoring. The model is a
Spark ML pipeline (feature hashing, one-hot encoding, logistic regression), so
fitting and scoring run as distributed jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from aeflow.session import checkpointed

LABELS = {"Serious": 1.0, "Non-serious": 0.0}
#: Hash slots per distinct token, so that few tokens share one.
SLOTS_PER_TOKEN = 8


def report_examples(rows: DataFrame) -> DataFrame:
    """One example per distinct report row, with its token list and numeric label."""
    grouped = rows.groupBy("safety_report_id", "seriousness", "patient_age", "patient_sex", "source_country").agg(
        F.collect_set(F.concat(F.lit("drug:"), F.col("drug_name"))).alias("drugs"),
        F.collect_set(F.concat(F.lit("reaction:"), F.lower(F.col("reaction_term")))).alias("reactions"),
    )
    label = F.when(F.col("seriousness") == "Serious", F.lit(1.0)).when(F.col("seriousness") == "Non-serious", F.lit(0.0))
    return grouped.select(
        "safety_report_id",
        label.alias("label"),
        F.col("patient_age").cast("double").alias("age"),
        F.col("patient_age").isNull().cast("double").alias("age_missing"),
        F.coalesce(F.col("patient_sex"), F.lit("Unknown")).alias("sex"),
        F.coalesce(F.upper(F.col("source_country")), F.lit("??")).alias("country"),
        F.concat(F.col("drugs"), F.col("reactions")).alias("tokens"),
    ).where(F.col("label").isNotNull())


def token_slots(examples: DataFrame) -> int:
    """Size of the hashed feature space: it grows with the number of distinct tokens."""
    tokens = examples.select(F.explode("tokens").alias("t")).agg(F.approx_count_distinct("t")).first()[0]
    return 1 << (SLOTS_PER_TOKEN * max(tokens, 1) - 1).bit_length()


def seriousness_pipeline(slots: int, reg: float = 0.01) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCols=["sex", "country"], outputCols=["sex_i", "country_i"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["sex_i", "country_i"], outputCols=["sex_v", "country_v"], handleInvalid="keep"),
            Imputer(inputCols=["age"], outputCols=["age_f"], strategy="median"),
            HashingTF(inputCol="tokens", outputCol="tokens_v", numFeatures=slots, binary=True),
            VectorAssembler(inputCols=["age_f", "age_missing", "sex_v", "country_v", "tokens_v"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
        ]
    )


@dataclass
class SeriousnessModel:
    model: PipelineModel
    metrics: DataFrame
    predictions: DataFrame


def train_seriousness(rows: DataFrame, holdout: float = 0.2, seed: int = 17) -> SeriousnessModel:
    """Fit on a random share of the report ids and score the held-out rest.

    All versions of a report fall on the same side.

    ``metrics`` has one row per measure: examples used for training and testing,
    held-out accuracy, the accuracy of always answering the majority label, and
    the area under the ROC curve (NULL when a measure is undefined, such as an
    area under the curve with one label among the held-out reports).
    """
    examples = report_examples(rows).transform(checkpointed)
    held_out = F.pmod(F.xxhash64("safety_report_id", F.lit(seed)), F.lit(10_000)) < int(10_000 * holdout)
    train, test = examples.where(~held_out), examples.where(held_out)
    model = seriousness_pipeline(token_slots(train)).fit(train)
    scored = model.transform(test)
    stats = scored.agg(
        F.count(F.lit(1)).alias("test"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("positive_share"),
        F.count_distinct("label").alias("labels"),
    ).first()
    # The area under the ROC curve needs both labels among the held-out reports.
    auc = None
    if stats["labels"] == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    positive = stats["positive_share"]
    spark = rows.sparkSession
    metrics = spark.createDataFrame(
        [
            ("train_examples", float(train.count())),
            ("test_examples", float(stats["test"])),
            ("test_accuracy", None if stats["accuracy"] is None else float(stats["accuracy"])),
            ("majority_accuracy", None if positive is None else float(max(positive, 1.0 - positive))),
            ("test_auc", None if auc is None else float(auc)),
        ],
        "metric string, value double",
    )
    predictions = scored.select("safety_report_id", "label", "prediction", F.col("probability").cast("string").alias("probability"))
    return SeriousnessModel(model, metrics, predictions)
