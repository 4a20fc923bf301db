import numpy as np
from mercato.plans import recommender_jobs
from mercato.plans.inputs import Tables


def _vectors(spark, values):
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id int, features array<float>")


def test_ratings_are_computed_once(spark, monkeypatch, sf0001):
    rows = spark.sparkContext.accumulator(0)
    ratings = recommender_jobs.ratings_with_keys(Tables(spark, sf0001))

    def counted(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(recommender_jobs, "ratings_with_keys", lambda t: ratings.mapInArrow(counted, ratings.schema))
    _, train, test = recommender_jobs.prepare(Tables(spark, sf0001))
    assert rows.value == train.count() + test.count() > 0
