"""Charge ranges, explained predictions and the promotion of a better model."""

from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargewise import presets as P
from chargewise.plans import jobs
from chargewise.plans import predictions as PR
from chargewise.plans.modeling import labelled_cohort, saved_model


def test_ranges_hold_nine_charges_in_ten(spark, sf001):
    got = PR.charge_ranges(spark, sf001).toPandas()
    assert (got["low"] <= got["prediction"]).all() and (got["prediction"] <= got["high"]).all()
    hit = ((got["low"] <= got["label"]) & (got["label"] <= got["high"])).mean()
    assert abs(hit - 0.9) <= 0.02 + 5 * (0.09 / len(got)) ** 0.5
    own = got[got["label"] > 0]
    assert ((own["high"] - own["low"]) / own["label"]).median() <= 1


def test_ranges_without_calibration_are_the_prediction(spark):
    rows = spark.createDataFrame([(5.0, 4.0)], "label double, prediction double")
    assert tuple(PR.calibrated_ranges(rows, rows.limit(0)).select("low", "high").first()) == (4.0, 4.0)


def test_parts_equal_replacing_inputs_in_all_orders(spark, sf0001):
    model = jobs.load_model(saved_model(spark, sf0001))
    stays = labelled_cohort(spark, sf0001).select(*PR.MODEL_INPUTS).toPandas()
    got = PR.explain_charges(spark, sf0001).toPandas()
    assert len(got) == len(stays)
    row = stays.iloc[len(stays) // 2]
    mean = {}
    for known in range(16):
        mixed = stays.copy()
        for i, c in enumerate(PR.MODEL_INPUTS):
            if known >> i & 1:
                mixed[c] = row[c]
        mean[known] = model.transform(spark.createDataFrame(mixed)).agg(F.avg("prediction")).first()[0]
    parts = np.zeros(4)
    for order in permutations(range(4)):
        known = 0
        for i in order:
            parts[i] += (mean[known | 1 << i] - mean[known]) / 24
            known |= 1 << i
    names = ["prediction", "base", "los_part", "diagnosis_part", "procedure_part", "division_part"]
    want = [mean[15], mean[0], *parts]
    assert np.abs(got[names].to_numpy() - want).max(axis=1).min() < 0.001
    assert np.abs(got["base"] + got[names[2:]].sum(axis=1) - got["prediction"]).max() < 0.001


def test_the_better_model_goes_into_service(spark, sf001, tmp_path):
    before = jobs.load_model(saved_model(spark, sf001)).stages[-1].uid
    got = {r.model: r for r in PR.promote_better_model(spark, sf001, service_root=str(tmp_path)).collect()}
    delivered = PR.delivered_cohort(spark, sf001).count()
    current, candidate = got["current"], got["candidate"]
    assert candidate.n_train + candidate.n_test == current.n_train + delivered and current.n_test == candidate.n_test > 0
    assert current.chosen != candidate.chosen and candidate.chosen == (candidate.rmse < current.rmse)
    assert jobs.load_model(saved_model(spark, sf001)).stages[-1].uid == before
    served = jobs.load_model(f"{tmp_path}/{P.DEFAULT_DIAGNOSIS}").stages[-1].uid
    assert (served == before) == current.chosen


@pytest.mark.parametrize("kind", ["charge_ranges", "explain_charges", "promote_better_model"])
def test_repeated_and_missing_values(spark, odd, kind):
    assert getattr(PR, kind)(spark, odd).count() > 0
