"""Predict a paper's primary category from its title and abstract, using naive Bayes on hashed tokens."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
)

from collabgraph.functions.dates import utc_year
from collabgraph.functions.text import tokenize
from collabgraph.learning.outcome import PredictionResult, compute_success_rate
from collabgraph.operators.catalogue import primary_category
from collabgraph.scratch import materialize, materialize_with_metrics


def predict_categories(
    papers: DataFrame, from_year: int = 2022, n_features: int = 2**15
) -> PredictionResult:
    """Train on the labelled papers published before `from_year`, and predict categories for the remaining papers.

    Predictions have `paper_id`, `predicted` and `confidence`; the report has the `accuracy` on the labelled holdout
    papers. Tokens are hashed into `n_features` buckets, so the model has that many weights per category.
    """
    is_training = primary_category().isNotNull() & coalesce(
        utc_year("published") < from_year, lit(False)
    )
    documents = papers.select(
        "paper_id",
        primary_category().alias("category"),
        is_training.alias("for_training"),
        array_distinct(tokenize(concat_ws(" ", "title", "summary"))).alias("tokens"),
    )
    documents, stats = materialize_with_metrics(
        documents, n_training=count_if("for_training")
    )
    holdout = documents.where(~col("for_training"))
    if stats.n_training:
        model = _pipeline(n_features).fit(documents.where("for_training"))
        categories = lit(model.stages[0].labels)
        holdout = model.transform(holdout)
        predicted = categories[col("prediction").cast("int")]
        confidence = array_max(vector_to_array("probability"))
    else:
        predicted = lit(None).cast("string")
        confidence = lit(0.0)
    scored = materialize(
        holdout.select(
            "paper_id",
            predicted.alias("predicted"),
            confidence.alias("confidence"),
            "category",
        )
    )
    return PredictionResult(
        scored.drop("category"),
        compute_success_rate(scored, col("predicted") == col("category"), "accuracy"),
    )


def _pipeline(n_features: int) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(
                inputCol="category",
                outputCol="label",
                stringOrderType="alphabetAsc",
                handleInvalid="keep",
            ),
            HashingTF(
                inputCol="tokens",
                outputCol="present",
                numFeatures=n_features,
                binary=True,
            ),
            IDF(inputCol="present", outputCol="features", minDocFreq=1),
            NaiveBayes(smoothing=0.1),
        ]
    )
