"""Hire-outcome model: learn from closed candidates, score open ones.

Features come only from profile columns that are known before the outcome
(status, stage, disqualification fields and hired_at are excluded). Training
and scoring run as Spark ML pipelines, distributed over the profile rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.plans.common import Funnel

CATEGORICAL = ("seniority", "domain", "job_code")
NUMERIC = ("referral_n", "sourced_n", "mapea_n", "make_contact_n", "interview_n", "proposal_n",
           "has_resume", "has_cover_letter", "n_tags", "n_skills", "n_experience",
           "n_education", "n_answers", "active_days", "created_day")


def outcome_features(profile: DataFrame) -> DataFrame:
    def flag(c):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    def size(c):
        return F.coalesce(F.size(c), F.lit(0)).cast("double")

    label = F.when(F.col("status") == "hired", 1.0).when(F.col("status") == "disqualified", 0.0)
    return profile.select(
        "id", "status", label.alias("label"),
        F.coalesce("seniority", F.lit("none")).alias("seniority"),
        F.coalesce("domain", F.lit("none")).alias("domain"),
        F.coalesce(F.col("job.shortcode"), F.lit("none")).alias("job_code"),
        flag("referral").alias("referral_n"), flag("sourced").alias("sourced_n"),
        flag("mapea").alias("mapea_n"), flag("make_contact").alias("make_contact_n"),
        flag("interview").alias("interview_n"), flag("proposal").alias("proposal_n"),
        F.col("resume").isNotNull().cast("double").alias("has_resume"),
        F.coalesce((F.length("cover_letter") > 0).cast("double"), F.lit(0.0)).alias("has_cover_letter"),
        size("tags").alias("n_tags"), size("skills").alias("n_skills"),
        size("experience_entries").alias("n_experience"),
        size("education_entries").alias("n_education"), size("answers").alias("n_answers"),
        F.coalesce((F.unix_seconds("updated_at") - F.unix_seconds("created_at")) / 86400.0,
                   F.lit(0.0)).alias("active_days"),
        F.coalesce(F.unix_seconds("created_at") / 86400.0, F.lit(0.0)).alias("created_day"))


def outcome_pipeline(seed: int = 7) -> Pipeline:
    # Hashed, so that no list of jobs or domains is gathered; their number may grow with the data.
    hashed = FeatureHasher(inputCols=list(CATEGORICAL), outputCol="groups", numFeatures=256)
    vec = VectorAssembler(inputCols=[*NUMERIC, "groups"], outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4,
                        seed=seed)
    return Pipeline(stages=[hashed, vec, gbt])


def holdout_auc(profile: DataFrame, seed: int = 7) -> float:
    """Area under ROC on a held-out fifth of the labelled candidates."""
    data = outcome_features(profile).where(F.col("label").isNotNull())
    train, test = data.randomSplit([0.8, 0.2], seed=seed)
    model = outcome_pipeline(seed).fit(train)
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))


def hire_outcome_model(spark: SparkSession, base: str, seed: int = 7) -> DataFrame:
    feats = outcome_features(Funnel(spark, base).profile).checkpoint()
    model = outcome_pipeline(seed).fit(feats.where(F.col("label").isNotNull()))
    scored = model.transform(feats.where(F.col("status") == "open"))
    return scored.select("id", vector_to_array("probability")[1].alias("p_hire"))
