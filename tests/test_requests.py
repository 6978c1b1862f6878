"""Checking and scoring prediction request bodies."""

from chargewise.functions.requests import check_bodies


def _check(spark, bodies, width=3):
    df = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    return [(r.values, r.error) for r in check_bodies(df, width).orderBy("i").collect()]


def test_text_after_the_json_value_is_invalid(spark):
    # Request bodies below are made up for the test.
    good = '{"data":"1,2,3"}'
    bodies = [good + " xyz", good + "}", good + " " + good, good + "," + good, good + "],[1", "", " ", f" {good}\n"]
    assert [e for _, e in _check(spark, bodies)] == ["invalid_json"] * 7 + [None]


def test_request_outcomes(spark):
    # Request bodies below are made up for the test.
    bodies = [
        '{"data": "1,0,2"}',
        '{"data": " 1.0 , 2.5e1,\\t-3 "}',
        None,
        '{"data": "1,2',
        '{"payload": "1,2,3"}',
        '{"data": [1, 2, 3]}',
        '{"data": "1,x,3"}',
        '{"data": "1,NaN,3"}',
        '{"data": "1,1e999,3"}',
        '{"data": "1,2"}',
        '{"data": "1,2,3,4"}',
        '{"data": "1,2,3", "extra": true}',
        '{"data": "1,,3"}',
        '[1, 2, 3]',
        '{"data": "x,y"}',
    ]
    got = _check(spark, bodies)
    assert got == [
        ([1.0, 0.0, 2.0], None),
        ([1.0, 25.0, -3.0], None),
        (None, "invalid_json"),
        (None, "invalid_json"),
        (None, "no_data"),
        (None, "no_data"),
        (None, "bad_value"),
        (None, "bad_value"),
        (None, "bad_value"),
        (None, "wrong_width"),
        (None, "wrong_width"),
        ([1.0, 2.0, 3.0], None),
        (None, "bad_value"),
        (None, "no_data"),
        (None, "bad_value"),
    ]


def test_scored_requests_match_batch_scoring(spark, sf001):
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import functions as F

    from chargewise.plans import jobs
    from chargewise.plans.modeling import labelled_cohort, saved_model
    from chargewise.plans.requests import checked_requests, score_checked

    path = saved_model(spark, sf001)
    model = jobs.load_model(path)
    scored = model.transform(labelled_cohort(spark, sf001)).limit(20)
    # Turn each scored row's assembled vector into a request body, plus one bad request.
    bodies = scored.select(
        F.monotonically_increasing_id().alias("request_id"),
        F.current_timestamp().cast("timestamp_ntz").alias("received_at"),
        F.to_json(F.struct(F.array_join(vector_to_array("features").cast("array<string>"), ",").alias("data"))).alias("body"),
        F.col("prediction").alias("expected"),
    )
    width = model.stages[-1].numFeatures
    out = score_checked(checked_requests(bodies.drop("expected"), width), path)
    joined = out.join(bodies.select("request_id", "expected"), "request_id").collect()
    assert len(joined) == 20
    assert all(r.error is None and abs(r.prediction - r.expected) < 1e-9 for r in joined)


def test_score_requests_reports_every_request(spark, sf001):
    from chargewise.plans.requests import requests, score_requests

    out = score_requests(spark, sf001)
    assert out.count() == requests(spark, sf001).count()
    assert out.filter("(error IS NULL) = (prediction IS NULL)").count() == 0
