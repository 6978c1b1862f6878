"""Encoding, metrics, the boosted model, saving and reloading."""

import math
import statistics
from collections import Counter
from threading import Barrier

import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from chargewise import presets as P
from chargewise.operators import features as FT
from chargewise.operators import model as MD
from chargewise.operators.model import fit_charge_model, regression_metrics


def _frequency_orders(stays):
    """Position of every value of each category, most frequent first, ties by value."""
    counts = {c: Counter(s[c] for s in stays) for c in P.CATEGORICAL_FEATURES}
    return {c: {v: i for i, v in enumerate(sorted(n, key=lambda v: (-n[v], v)))} for c, n in counts.items()}


def _vector(stay, orders):
    """Length of stay, then one block per category with a 1 at the value's position, if it has one."""
    return (stay["LOS"], *[float(orders[c].get(stay[c]) == i) for c in P.CATEGORICAL_FEATURES for i in range(len(orders[c]))])


def _median_relative_error(pairs):
    return statistics.median(abs(p - y) / y for y, p in pairs if y > 0)


def _codes(spark, values):
    return spark.createDataFrame([(v,) for v in values], "c string")


def test_index_most_frequent_first_ties_by_value(spark):
    df = _codes(spark, ["c", "c", "b", "a", "a", "b", "d", "c"])
    model = FT.indexer(["c"]).fit(df)
    got = {r.c: r.c_IND for r in model.transform(df).distinct().collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0, "d": 3.0}


def test_error_mode_gives_n_slots_and_raises_on_unseen(spark):
    df = _codes(spark, ["c", "c", "b", "a", "a", "b", "d", "c"])
    model = FT.fit_features(df, numeric=[], categorical=["c"], handle_invalid="error")
    d = model.transform(_codes(spark, ["d"])).first().c_ENC
    assert d.toArray().tolist() == [0.0, 0.0, 0.0, 1.0]
    with pytest.raises(Exception):
        model.transform(_codes(spark, ["zz"])).collect()


def test_keep_mode_gives_n_slots_and_unseen_or_null_sets_none(spark):
    df = _codes(spark, ["c", "c", "b", "a", "a", "b", "d", "c"])
    model = FT.fit_features(df, numeric=[], categorical=["c"], handle_invalid="keep")
    out = {r.c: r.c_ENC.toArray().tolist() for r in model.transform(_codes(spark, ["d", "zz", None])).collect()}
    assert out == {"d": [0.0, 0.0, 0.0, 1.0], "zz": [0.0] * 4, None: [0.0] * 4}


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 1.0), (6.0, 7.0)], "label double, prediction double")
    r = regression_metrics(df).first()
    assert r.n == 4 and math.isclose(r.mse, 1.5) and math.isclose(r.rmse, 1.224745, rel_tol=1e-6)
    assert math.isclose(r.mae, 1.0) and math.isclose(r.r2, 0.571429, rel_tol=1e-5)


def test_regression_metrics_r2_is_null_for_constant_labels(spark):
    df = spark.createDataFrame([(3.0, 2.0), (3.0, 4.0)], "label double, prediction double")
    assert regression_metrics(df).first().r2 is None


def test_split_is_keyed_and_within_tolerance(spark, sf001):
    from chargewise.plans.modeling import train_test_split

    a = train_test_split(spark, sf001)
    b = train_test_split(spark, sf001).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    n = a.count()
    share = a.filter(F.col("side") == "train").count() / n
    assert abs(share - 0.7) <= 0.02 + 3 * math.sqrt(0.21 / n)


def test_split_rows_without_key_still_spread(spark):
    df = spark.range(4000).select(F.lit(None).cast("string").alias("KEY_NIS"), F.col("id").cast("string").alias("v"))
    share = FT.with_side(df).filter(F.col("side") == "train").count() / 4000
    assert abs(share - 0.7) < 0.05


def test_trees_on_one_category_predict_group_means(spark):
    """A model given only a five-valued category learns each group's mean label."""
    # Stays below are made up for the test.
    rows = [(f"k{i}", f"p{i % 5}", 100.0 * (i % 5) + (i % 3)) for i in range(300)]
    df = spark.createDataFrame(rows, "KEY_NIS string, I10_PR1 string, label double")
    model = fit_charge_model(df, numeric=[], categorical=["I10_PR1"])
    means = {r[0]: r[1] for r in df.groupBy("I10_PR1").agg(F.avg("label")).collect()}
    for r in model.transform(df).select("I10_PR1", "prediction").distinct().collect():
        assert math.isclose(r.prediction, means[r.I10_PR1], abs_tol=1e-6)


def test_empty_cohort_raises_clearly(spark):
    df = spark.createDataFrame([], "label double, LOS double, I10_DX1 string, I10_PR1 string, HOSP_DIVISION string")
    with pytest.raises(ValueError, match="empty"):
        fit_charge_model(df)


def test_model_roundtrip_scores_identically_and_meets_quality(spark, sf001):
    from chargewise.plans.modeling import labelled_cohort, model_roundtrip

    out = model_roundtrip(spark, sf001)
    assert out.filter(F.col("before") != F.col("after")).count() == 0
    labels = labelled_cohort(spark, sf001).select(P.KEY, P.LABEL).distinct()
    rel = out.join(labels, P.KEY).filter(F.col(P.LABEL) > 0).agg(
        F.median(F.abs(F.col("before") - F.col(P.LABEL)) / F.col(P.LABEL))
    )
    assert rel.first()[0] <= 0.15


def test_holdout_error_by_round_laws(spark, sf001):
    from chargewise.plans.modeling import holdout_error_by_round

    rows = holdout_error_by_round(spark, sf001).orderBy("round").collect()
    assert [r["round"] for r in rows] == list(range(1, 16))
    train = [r.train_rmse for r in rows]
    assert all(b <= a + 1e-6 for a, b in zip(train, train[1:]))


def test_encoding_dictionary_vectors(spark, sf001):
    from chargewise.plans.modeling import encoding_dictionary

    rows = encoding_dictionary(spark, sf001).collect()
    for col in P.CATEGORICAL_FEATURES:
        entries = [r for r in rows if r.column == col]
        n = len(entries)
        assert sorted(r["index"] for r in entries) == [float(i) for i in range(n)]
        for r in entries:
            assert r.vector.size == n and r.vector == Vectors.sparse(n, [int(r["index"])], [1.0])


def test_libsvm_export_reads_back(spark, sf001, tmp_path):
    from chargewise.plans.modeling import assemble_features, export_training_libsvm

    back = export_training_libsvm(spark, sf001, str(tmp_path / "svm"))
    want = assemble_features(spark, sf001).select("label", "features")
    def norm(df):
        return sorted((r.label, tuple(r.features.toArray())) for r in df.collect())

    assert norm(back) == norm(want)


def test_encoders_fitted_on_training_rows_leave_unseen_values_without_slot(spark, sf001):
    from chargewise.plans.modeling import fit_feature_encoders, labelled_cohort

    out = fit_feature_encoders(spark, sf001)
    cohort = FT.with_side(labelled_cohort(spark, sf001))
    train = cohort.filter(F.col("side") == "train")
    sizes = [train.select(c).distinct().count() for c in P.CATEGORICAL_FEATURES]
    width = 1 + sum(sizes)
    rows = out.collect()
    assert all(r.features.size == width for r in rows)
    assert len(rows) == cohort.count()
    seen = {c: {r[0] for r in train.select(c).distinct().collect()} for c in P.CATEGORICAL_FEATURES}
    orders = _frequency_orders(train.collect())
    stays = cohort.collect()
    assert any(s[c] not in seen[c] for s in stays for c in P.CATEGORICAL_FEATURES)
    assert sorted((r.KEY_NIS, tuple(r.features.toArray())) for r in rows) == sorted((s.KEY_NIS, _vector(s, orders)) for s in stays)


def test_batch_score_scores_stays_with_invalid_charges_and_unseen_codes(spark, sf001):
    from chargewise.plans.modeling import batch_score, scorable_stays
    from chargewise.plans.records import records

    scored = batch_score(spark, sf001).collect()
    stays = scorable_stays(records(spark, sf001)).select("KEY_NIS", "TOTCHG").collect()
    assert sorted(r.KEY_NIS for r in scored) == sorted(s.KEY_NIS for s in stays)
    assert all(r.prediction is not None for r in scored)
    charges = {s.KEY_NIS: float(s.TOTCHG) for s in stays if s.TOTCHG and s.TOTCHG.isdecimal()}
    assert len(charges) < len({s.KEY_NIS for s in stays})
    assert _median_relative_error([(charges[r.KEY_NIS], r.prediction) for r in scored if r.KEY_NIS in charges]) <= 0.15


def test_hospital_charge_index_against_scored_stays(spark, sf001):
    from chargewise.plans import jobs
    from chargewise.plans.modeling import hospital_charge_index, labelled_cohort, saved_model

    path = saved_model(spark, sf001)
    sums = {}
    for r in jobs.load_model(path).transform(labelled_cohort(spark, sf001)).select("HOSP_NIS", "label", "prediction").collect():
        n, y, p = sums.get(r.HOSP_NIS, (0, 0.0, 0.0))
        sums[r.HOSP_NIS] = (n + 1, y + r.label, p + r.prediction)
    got = hospital_charge_index(spark, sf001, path).collect()
    assert len(got) == len(sums)
    for r in got:
        n, y, p = sums[r.HOSP_NIS]
        assert r.stays == n and math.isclose(r.observed_charge, y) and math.isclose(r.expected_charge, p)
        assert math.isclose(r.charge_index, y / p)
    assert math.isclose(sum(r.expected_charge for r in got), sum(r.observed_charge for r in got), rel_tol=0.05)


def test_metrics_by_division_add_up_to_the_test_side(spark, sf001):
    from chargewise.plans.modeling import evaluate_holdout_model, holdout_error_by_round, labelled_cohort, metrics_by_division

    by_division = metrics_by_division(spark, sf001).collect()
    overall = evaluate_holdout_model(spark, sf001).first()
    assert sum(r.n for r in by_division) == overall.n_test
    assert overall.n_train + overall.n_test == labelled_cohort(spark, sf001).count()
    assert math.isclose(sum(r.n * r.mse for r in by_division) / overall.n_test, overall.mse, rel_tol=1e-6)
    assert math.isclose(sum(r.n * r.mae for r in by_division) / overall.n_test, overall.mae, rel_tol=1e-6)
    last = holdout_error_by_round(spark, sf001).orderBy("round").collect()[-1]
    assert math.isclose(last.test_rmse, overall.rmse, rel_tol=1e-6)


def test_export_test_libsvm_rows_are_distinct_test_stays(spark, sf001, tmp_path):
    from chargewise.plans.modeling import export_test_libsvm, labelled_cohort

    back = export_test_libsvm(spark, sf001, str(tmp_path / "svm")).collect()
    test = FT.with_side(labelled_cohort(spark, sf001)).filter(F.col("side") == "test").select("KEY_NIS", "label").collect()
    assert sorted(r.label for r in back) == sorted(r.label for r in sorted(test)[:100])


def test_assembled_vectors_equal_length_of_stay_and_indicator_blocks(spark, sf001):
    """Brute force: rebuild each vector from the frequency order of the cohort's values."""
    from chargewise.plans.modeling import assemble_features, one_hot_encode, training_frame
    from chargewise.plans.records import z38_cohort

    cohort = z38_cohort(spark, sf001).collect()
    orders = _frequency_orders(cohort)
    expected = [(r["KEY_NIS"], r["TOTCHG"], _vector(r, orders)) for r in cohort]
    got = [(r.KEY_NIS, r.label, tuple(r.features.toArray())) for r in assemble_features(spark, sf001).collect()]
    assert sorted(got) == sorted(expected)
    frame = training_frame(spark, sf001)
    assert frame.columns == ["label", "features"]
    assert sorted((r.label, tuple(r.features.toArray())) for r in frame.collect()) == sorted(e[1:] for e in expected)
    blocks = [(r[0], tuple(x for block in r[1:] for x in block.toArray())) for r in one_hot_encode(spark, sf001).collect()]
    assert sorted(blocks) == sorted((key, vector[1:]) for key, _, vector in expected)


def test_boosted_trees_score_every_stay_within_the_quality_floor(spark, sf001):
    from chargewise.plans.modeling import boosted_regression, labelled_cohort

    rows = boosted_regression(spark, sf001).collect()
    stays = labelled_cohort(spark, sf001).select("KEY_NIS", "label").collect()
    assert sorted((r.KEY_NIS, r.label) for r in rows) == sorted((s.KEY_NIS, s.label) for s in stays)
    assert _median_relative_error([(r.label, r.prediction) for r in rows]) <= 0.15


def test_models_per_category_sizes_and_saved_models(spark, data_root, tmp_path):
    from chargewise.functions.codes import category, single_code
    from chargewise.functions.numeric import all_valid
    from chargewise.plans.modeling import models_per_category, scorable_stays, score_by_category_models
    from chargewise.plans.records import records

    folder = str(data_root / "sf0.1")
    sizes = {
        r[0]: r[1]
        for r in records(spark, folder)
        .filter(single_code() & all_valid(P.VALIDATED_NUMERICS))
        .groupBy(category())
        .count()
        .collect()
    }
    out = models_per_category(spark, folder, models=str(tmp_path)).collect()
    assert {r.category for r in out} == {c for c, n in sizes.items() if n >= 200}
    for r in out:
        assert r.n_train + r.n_test == sizes[r.category] and r.rmse is not None
        assert PipelineModel.load(str(tmp_path / r.category)).stages

    scored = score_by_category_models(spark, folder, str(tmp_path)).collect()
    stays = scorable_stays(records(spark, folder), "").select("KEY_NIS", "I10_DX1", "TOTCHG").collect()
    assert Counter((r.KEY_NIS, r.category) for r in scored) == Counter((s.KEY_NIS, s.I10_DX1[:3]) for s in stays)
    assert all((r.prediction is not None) == (r.category in {o.category for o in out}) for r in scored)
    charges = {s.KEY_NIS: float(s.TOTCHG) for s in stays if s.TOTCHG and s.TOTCHG.isdecimal()}
    known = [(r.category, charges[r.KEY_NIS], r.prediction) for r in scored if r.prediction is not None and r.KEY_NIS in charges]
    means = {c: statistics.mean(y for k, y, _ in known if k == c) for c in {k for k, _, _ in known}}
    assert statistics.median(abs(p - y) for _, y, p in known) < statistics.median(abs(means[c] - y) for c, y, _ in known)


def test_category_models_are_fitted_on_all_cores_at_once_and_largest_first(spark, tmp_path, monkeypatch):
    from chargewise.plans import modeling

    # Stays below are made up for the test.
    sizes = {"A01": 20, "B02": 30, "C03": 40, "D04": 50, "E05": 60, "F06": 70}
    stays = spark.createDataFrame([(f"{c}-{i}", f"{c}0") for c, n in sizes.items() for i in range(n)], "KEY_NIS string, I10_DX1 string")
    columns = {"I10_PR1": "p", "I10_DX2": None, "I10_PR2": None, "HOSP_DIVISION": "1", **dict.fromkeys(P.VALIDATED_NUMERICS, "1")}
    stays.select("*", *[F.lit(v).cast("string").alias(c) for c, v in columns.items()]).write.parquet(f"{tmp_path}/discharge_records.parquet")
    constant = PipelineModel([SQLTransformer(statement="SELECT *, 1D AS prediction FROM __THIS__")])
    all_started, order = Barrier(len(sizes), timeout=60), []

    def fit_together(train):
        all_started.wait()
        return constant

    def fit_in_turn(train):
        order.append(train.first()["I10_DX1"][:3])
        return constant

    monkeypatch.setattr(SparkContext, "defaultParallelism", len(sizes))
    monkeypatch.setattr(modeling, "fit_charge_model", fit_together)
    rows = modeling.models_per_category(spark, str(tmp_path), min_rows=1, models=f"{tmp_path}/models").collect()
    assert {r.category: r.n_train + r.n_test for r in rows} == sizes
    monkeypatch.setattr(modeling, "fit_charge_model", fit_in_turn)
    modeling.models_per_category(spark, str(tmp_path), min_rows=1, models=f"{tmp_path}/models", at_once=1)
    assert order == sorted(sizes, reverse=True)


def test_model_error_by_arrival_month_against_brute_force(spark, sf001):
    from chargewise.operators.cohort import prepare_cohort
    from chargewise.plans import jobs
    from chargewise.plans.lines import lines
    from chargewise.plans.modeling import model_error_by_arrival_month, saved_model
    from chargewise.sources.deliveries import first_arrival_lines
    from chargewise.sources.fixed_width import parse_lines, read_layout

    layout = read_layout(spark, sf001)
    parsed = parse_lines(first_arrival_lines(lines(spark, sf001)), layout, keep=["arrived_at"])
    cohort = prepare_cohort(parsed).withColumnRenamed("TOTCHG", "label")
    rows = jobs.load_model(saved_model(spark, sf001)).transform(cohort).select("arrived_at", "label", "prediction").collect()
    months = {}
    for r in rows:
        months.setdefault(r.arrived_at.date().replace(day=1), []).append((r.label, r.prediction))
    got = {r.arrival_month: r for r in model_error_by_arrival_month(spark, sf001).collect()}
    assert set(got) == set(months)
    for month, pairs in months.items():
        r = got[month]
        errors = [y - p for y, p in pairs]
        assert r.stays == len(pairs)
        assert math.isclose(r.rmse, math.sqrt(sum(x * x for x in errors) / len(errors)), rel_tol=1e-9)
        assert math.isclose(r.mae, sum(abs(x) for x in errors) / len(errors), rel_tol=1e-9)
        rel = sorted(abs(y - p) / y for y, p in pairs if y > 0)
        n = len(rel)
        lo = sum(v < r.median_relative_error for v in rel) + 1
        hi = sum(v <= r.median_relative_error for v in rel)
        assert lo - max(1, math.ceil(0.01 * n)) <= 0.5 * n <= hi + max(1, math.ceil(0.01 * n))
        assert statistics.median(rel) >= 0


def test_tuning_marks_and_saves_the_setting_with_the_lowest_error(spark, sf001, tmp_path):
    from chargewise.plans.modeling import labelled_cohort, tune_charge_model

    rows = tune_charge_model(spark, sf001, str(tmp_path)).collect()
    assert {(r.max_depth, r.learning_rate) for r in rows} == {(3, 0.1), (3, 0.3), (6, 0.1), (6, 0.3)}
    best = min(rows, key=lambda r: (r.rmse, r.max_depth, r.learning_rate))
    assert [r for r in rows if r.best] == [best]
    charges = [r.label for r in labelled_cohort(spark, sf001).collect()]
    assert best.mae < statistics.mean(abs(y - statistics.mean(charges)) for y in charges)
    saved = PipelineModel.load(str(tmp_path / "Z38")).stages[-1]
    assert saved.getMaxDepth() == best.max_depth and saved.getStepSize() == best.learning_rate


def test_training_passes_have_one_partition_for_each_core(spark, monkeypatch):
    class Partitions:
        def fit(self, df):
            return df.rdd.getNumPartitions(), df.count()

    monkeypatch.setattr(MD, "charge_pipeline", lambda *a, **k: Partitions())
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(1000, numPartitions=5 * cores).select(F.col("id").alias(P.LABEL), F.lit(1.0).alias("LOS"))
    assert fit_charge_model(rows, categorical=[]) == (cores, 1000)
    assert fit_charge_model(rows.coalesce(1), categorical=[]) == (1, 1000)
