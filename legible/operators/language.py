"""Language of catalogued books whose metadata lacks one.

A multinomial naive Bayes model (Spark ML) is trained on the word counts of
books whose language is known and applied to the others. Features are hashed
lower-cased words of the whole text, so the model's size is fixed by the
number of hash buckets and languages, never by the vocabulary, and both
training and prediction are distributed over the texts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

HASH_BUCKETS = 1 << 18


def fit_and_predict(books: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Train on rows with a language and label every row without one.

    ``books`` has ``id``, ``value`` (the text) and ``language`` (NULL where unknown).

    Returns ``id, predicted_language, confidence``.
    """
    known = books.filter(F.col("language").isNotNull())
    unknown = books.filter(F.col("language").isNull())
    tokenizer = RegexTokenizer(inputCol="value", outputCol="tokens", pattern=r"[^\p{L}]+", toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_BUCKETS)
    indexer = StringIndexer(inputCol="language", outputCol="label", handleInvalid="skip")
    nb = NaiveBayes(smoothing=smoothing, modelType="multinomial")
    model = Pipeline(stages=[tokenizer, tf, indexer, nb]).fit(known)
    labels = model.stages[2].labels
    predicted = model.transform(unknown.withColumn("language", F.lit(labels[0]) if labels else F.lit(None)))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_language", labels=labels)
    out = to_label.transform(predicted)
    return out.select(
        "id",
        "predicted_language",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
