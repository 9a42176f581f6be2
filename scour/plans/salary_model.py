"""Salary midpoints learned from what a posting asks for.

Features are only the title, city, education and skill tags of a curated posting, hashed
into a fixed number of slots, so no vocabulary is gathered and none is cut short. A ridge
linear regression learns the truncated salary midpoint. Postings dated before the cut-off
date train the model; later postings are scored. The fitted pipeline is saved so that later
postings can be scored without refitting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.functions.tags import split_tags
from scour.plans.posting_reports import with_midpoint
from scour.plans.postings import TABLE, curated_postings
from scour.session import new_work_path
from scour.sources.lines import read_table

CUTOFF = dt.date(2019, 7, 1)
TEXT_FEATURES = ("title", "city", "education")
SLOTS = 1 << 16  # for the texts, and as many for the tags


def labelled_postings(lines: DataFrame) -> DataFrame:
    """Curated postings with a known salary midpoint and a posting date."""
    rows = with_midpoint(curated_postings(lines, "title", "city", "education", "skills", "salary_range",
                                          "posted_on"))
    rows = rows.filter(F.col("salary_midpoint").isNotNull() & F.col("posted_on").isNotNull())
    # A blank text cannot name a category; it has no feature.
    features = [F.nullif(F.col(c), F.lit("")).alias(f"{c}_feature") for c in TEXT_FEATURES]
    return rows.select("*", *features, split_tags(F.col("skills")).alias("tags"))


def salary_pipeline(max_iter: int = 100, reg_param: float = 0.01) -> Pipeline:
    texts = FeatureHasher(inputCols=[f"{c}_feature" for c in TEXT_FEATURES], outputCol="texts_vec", numFeatures=SLOTS)
    bag = HashingTF(inputCol="tags", outputCol="tags_vec", binary=True, numFeatures=SLOTS)
    features = VectorAssembler(inputCols=["texts_vec", "tags_vec"], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                             regParam=reg_param, elasticNetParam=0.0, solver="l-bfgs")
    return Pipeline(stages=[texts, bag, features, model])


def fit_salary_model(train: DataFrame, path: str | None = None) -> PipelineModel:
    """Fit on labelled postings and save the pipeline to ``path`` (a new folder) when given."""
    fitted = salary_pipeline().fit(train.withColumn("label", F.col("salary_midpoint").cast("double")))
    if path:
        fitted.write().save(path)
    return fitted


def score(model: PipelineModel, postings: DataFrame) -> DataFrame:
    """title, city, education, salary_midpoint and predicted_midpoint per posting."""
    scored = model.transform(postings.withColumn("label", F.col("salary_midpoint").cast("double")))
    return scored.select("title", "city", "education", "salary_midpoint",
                         F.col("prediction").alias("predicted_midpoint"))


def salary_midpoint_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Train on postings dated before the cut-off, save the model, score the rest.

    The model goes to ``model_path``, a new folder; without one, to the folder for intermediate files.
    """
    rows = labelled_postings(read_table(spark, root, TABLE))
    model = fit_salary_model(rows.filter(F.col("posted_on") < F.lit(CUTOFF)), model_path or new_work_path(spark, "salary-model"))
    return score(model, rows.filter(F.col("posted_on") >= F.lit(CUTOFF)))
