"""Who wrote a post? A model learned from labelled posts, stored, and applied to new ones.

A post's features are its words and its two colours.  The stored model holds the words and colours
that it knows, so posts with others can be labelled as well: what it doesn't know says nothing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallow.functions.text import without_stop_words, words

#: At most so many words and colours are learned, the most frequent ones; the fitted list passes through the driver.
MOST_FEATURES = 1 << 18
COLOURS = ("sidebar_color", "link_color")


def _traits() -> Column:
    """Words of a post, and its colours marked so that they can't be mistaken for words."""
    colours = [F.when(F.col(c).isNotNull(), F.concat(F.lit(f"#{c}="), F.col(c))) for c in COLOURS]
    return F.concat(without_stop_words(words("text")), F.array_compact(F.array(*colours)))


def fit_author_model(labelled: DataFrame, path: str, most_features: int = MOST_FEATURES) -> None:
    """Learn ``gender`` from the posts' ``text`` and colours and store the model in the new folder ``path``."""
    posts = labelled.select("gender", _traits().alias("traits"))
    label = StringIndexer(inputCol="gender", outputCol="label").fit(posts)
    steps = [CountVectorizer(inputCol="traits", outputCol="features", vocabSize=most_features),
             NaiveBayes(), IndexToString(inputCol="prediction", outputCol="author", labels=label.labels)]
    Pipeline(stages=steps).fit(label.transform(posts)).save(path)


def label_posts(posts: DataFrame, path: str) -> DataFrame:
    """``(unit_id, prediction)`` for every post, by the model stored in ``path``.

    Only the text and the colours are used.  A post of which the model knows nothing gets the
    most frequent label.
    """
    features = posts.select("unit_id", _traits().alias("traits"))
    return PipelineModel.load(path).transform(features).select("unit_id", F.col("author").alias("prediction"))
