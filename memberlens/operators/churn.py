"""How likely members are to leave, from a logistic regression on the features at hand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.session import materialise

MAX_ITERATIONS = 1000
TOLERANCE = 1e-12


def churn_scores(members: DataFrame, key: str, status: str, former: str, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """``(key, churn_probability)`` for every key with a row that is not ``former``.

    The model is fitted by maximum likelihood, without penalty, on all rows
    with a ``status``.  A missing number takes the column's mean, a missing
    category is one of its own.  A key's score is the mean over its rows that
    are not ``former``.  Without rows of both kinds everyone scores 0 or 1.

    Equal rows are counted first, so the fit and its probabilities need one
    row per combination of features, however many members there are; members
    then look theirs up.
    """
    rows = members.where(F.col(status).isNotNull())
    means = rows.agg(*[F.avg(c).alias(c) for c in numbers]).first()
    features = {c: F.coalesce(F.col(c).cast("double"), F.lit(means[c]), F.lit(0.0)) for c in numbers}
    # A prefix keeps a missing category apart from every text.
    features |= {c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("missing")) for c in categories}
    prepared = rows.select(key, *[f.alias(c) for c, f in features.items()], (F.col(status) == former).cast("double").alias("left"))
    counts = materialise(prepared.groupBy(*features, "left").agg(F.count(F.lit(1)).cast("double").alias("rows")), "churn-counts")
    if counts.isEmpty():
        return prepared.select(key, F.lit(0.0).alias("churn_probability"))
    encoded = [f"{c}_code" for c in categories]
    encoder = Pipeline(stages=[
        StringIndexer(inputCols=list(categories), outputCols=[f"{c}_index" for c in categories]),
        OneHotEncoder(inputCols=[f"{c}_index" for c in categories], outputCols=encoded),
        VectorAssembler(inputCols=[*numbers, *encoded], outputCol="features"),
    ]).fit(counts)
    vectors = encoder.transform(counts)
    model = LogisticRegression(labelCol="left", weightCol="rows", maxIter=MAX_ITERATIONS, tol=TOLERANCE).fit(vectors)
    # The fitted model holds the session, which cannot always be sent to executors; its numbers can.
    terms = F.zip_with(vector_to_array("features"), F.lit(model.coefficients.tolist()), lambda x, weight: x * weight)
    margin = F.aggregate(terms, F.lit(float(model.intercept)), lambda total, term: total + term)
    probability = (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("churn_probability")
    scores = materialise(vectors.where(F.col("left") == 0).select(*features, probability), "churn-scores")
    scored = prepared.where(F.col("left") == 0).join(scores, list(features))
    return scored.groupBy(key).agg(F.avg("churn_probability").alias("churn_probability"))
