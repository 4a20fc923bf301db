"""How positive or negative review messages read, learned from the scores given with them."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import WHITESPACE_CLASS, strip_ws

CLASSES = ("negative", "neutral", "positive")
#: The model weighs this many words, the most frequent ones; others tell it nothing.
WORDS = 1 << 15
REGULARISATION = 1e-4


def review_sentiment(reviews: DataFrame) -> DataFrame:
    """``_id``, ``polarity`` (-1 to 1) and ``classification`` of every review document.

    A regression over the words of a message gives the chance of each class of scores.  The penalty
    leaves the intercepts free, so the mean chance of a class equals its share among the messages.  Upper case
    and the kind of white space don't matter.  Both results are null for a missing or blank message.
    """
    message = strip_ws(F.lower("review_comment_message"))
    written = reviews.where(message != "").select(
        "_id", F.split(message, f"{WHITESPACE_CLASS}+").alias("words"),
        F.when(F.col("review_score") >= 4, 2.0).when(F.col("review_score") == 3, 1.0).otherwise(0.0).alias("label"))
    if written.isEmpty():
        return reviews.select("_id", F.lit(None).cast("double").alias("polarity"),
                              F.lit(None).cast("string").alias("classification"))
    words = CountVectorizer(vocabSize=WORDS, binary=True, inputCol="words", outputCol="features").fit(written)
    featured = words.transform(written)
    model = LogisticRegression(family="multinomial", regParam=REGULARISATION).fit(featured.select("features", "label"))
    chance = vector_to_array("probability")
    # Classes that no message has, from the last one on, are unknown to the model.
    share = lambda i: F.coalesce(F.get(chance, F.lit(i)), F.lit(0.0))
    read = model.transform(featured.select("_id", "features")).select(
        "_id", (share(2) - share(0)).alias("polarity"),
        F.get(F.array(*map(F.lit, CLASSES)), F.col("prediction").cast("int")).alias("classification"))
    return reviews.select("_id").join(read, "_id", "left")
