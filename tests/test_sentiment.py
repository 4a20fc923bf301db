"""Sentiment of review messages, on made-up reviews and on the smaller input."""

import random

import pytest
from pyspark.sql import functions as F

from mercato.operators.documents import review_documents
from mercato.operators.sentiment import review_sentiment
from mercato.plans import document_jobs
from mercato.plans.inputs import Tables

SCHEMA = "_id string, review_score int, review_comment_message string"


def test_telling_words_decide_and_blank_messages_have_none(spark):
    # Made-up messages: one word per class that only its reviews use, among words that say nothing.
    rng = random.Random(2)
    telling = {1: "broken", 3: "fair", 5: "superb"}
    rows = [(str(i), score, " ".join([*rng.choices(["box", "the", "came", "post"], k=4), telling[score]]))
            for i, score in enumerate(rng.choices([1, 3, 5], [2, 1, 4], k=600))]
    rows += [("null", 5, None), ("blank", 1, " \n\u00a0"), ("a", 1, "The BOX\n\tsuperb "), ("b", 5, "the box superb")]
    found = {row._id: row for row in review_sentiment(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    assert found["null"].polarity is found["null"].classification is found["blank"].polarity is None
    assert (found["a"].polarity, found["a"].classification) == (found["b"].polarity, "positive")
    names = {1: "negative", 3: "neutral", 5: "positive"}
    assert sum(found[i].classification == names[score] for i, score, _ in rows[:600]) >= 594


def test_no_messages_at_all(spark):
    rows = review_sentiment(spark.createDataFrame([("x", 5, None)], SCHEMA)).collect()
    assert [tuple(row) for row in rows] == [("x", None, None)]


def test_mean_polarity_follows_the_scores(spark, sf001):
    reviews = review_documents(Tables(spark, sf001).reviews).select("_id", "review_score")
    found = document_jobs.review_sentiment(spark, sf001).join(reviews, "_id").where("polarity is not null")
    score = F.when(F.col("review_score") >= 4, 1).when(F.col("review_score") == 3, 0).otherwise(-1)
    mean, share = found.agg(F.avg("polarity"), F.avg(score)).first()
    assert mean == pytest.approx(share, abs=0.05)
