"""Batch jobs: ingest to CSV and back, reruns, arguments, model building."""

import pytest

from chargewise.plans import jobs
from chargewise.sources.fixed_width import Field, Layout, render_line

LAYOUT = Layout((Field(1, "KEY_NIS", 1, 4), Field(2, "CODE", 5, 6), Field(3, "N", 11, 3)))


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, arrived_at timestamp_ntz, value string")


def test_ingest_writes_headed_csv_and_keeps_values_exact(spark, tmp_path):
    import datetime as dt

    t0, t1 = dt.datetime(2017, 1, 1), dt.datetime(2017, 2, 1)
    # Delivered lines below are made up for the test.
    rows = [
        ("f1", 1, t0, render_line({"KEY_NIS": "1", "CODE": "\tZ38", "N": "5"}, LAYOUT, ["CODE"])),
        ("f1", 1, t0, render_line({"KEY_NIS": "1", "CODE": "\tZ38", "N": "5"}, LAYOUT, ["CODE"])),
        ("f1", 2, t0, render_line({"KEY_NIS": "2", "CODE": 'a,"b', "N": None}, LAYOUT, ["CODE"])),
        ("f2", 1, t0, "old"),
        ("f2", 1, t1, render_line({"KEY_NIS": "3", "CODE": "Z38", "N": "7"}, LAYOUT, ["CODE"]) + "\r"),
    ]
    src = str(tmp_path / "lines")
    _lines(spark, rows).write.parquet(src)
    out = str(tmp_path / "csv")
    jobs.ingest(spark, src, out, LAYOUT)
    header = open(next((tmp_path / "csv").glob("part-*.csv"))).readline().strip()
    assert header == "KEY_NIS,CODE,N"
    back = sorted(tuple(r) for r in jobs.read_ingested(spark, out, LAYOUT).collect())
    assert back == [("1", "\tZ38", "5"), ("2", 'a,"b', None), ("3", "Z38", "7")]
    jobs.ingest(spark, src, out, LAYOUT)
    assert jobs.read_ingested(spark, out, LAYOUT).count() == 3


def test_ingest_requires_paths(spark):
    with pytest.raises(ValueError, match="missing required"):
        jobs.ingest(spark, "", "", LAYOUT)


def test_cli_requires_arguments():
    with pytest.raises(SystemExit):
        jobs.main(["ingest", "--source", "x"])


def test_csv_reader_rejects_reordered_header(spark, tmp_path):
    out = str(tmp_path / "csv")
    spark.createDataFrame([("1", "Z38", "5")], "N string, CODE string, KEY_NIS string").write.option("header", True).csv(out)
    with pytest.raises(Exception):
        jobs.read_ingested(spark, out, LAYOUT).collect()


def test_build_model_saves_under_diagnosis_and_replaces(spark, sf001, tmp_path):
    from chargewise.plans.records import records

    root = str(tmp_path / "models")
    path = jobs.build_model(spark, records(spark, sf001), "Z38", root)
    assert path.endswith("/Z38")
    again = jobs.build_model(spark, records(spark, sf001), "Z38", root)
    assert again == path
    model = jobs.load_model(path)
    assert model.stages[-1].getNumTrees == 15


def test_build_model_on_empty_cohort_fails_clearly(spark, sf001, tmp_path):
    from chargewise.plans.records import records

    with pytest.raises(ValueError, match="empty"):
        jobs.build_model(spark, records(spark, sf001), "NO-SUCH-CODE", str(tmp_path / "m"))


def test_direct_and_csv_paths_give_the_same_cohort(spark, sf001, tmp_path):
    from chargewise.operators.cohort import prepare_cohort
    from chargewise.plans.lines import cohort_from_lines
    from chargewise.sources.fixed_width import read_layout
    from chargewise.sources.tables import table_path

    layout = read_layout(spark, sf001)
    out = str(tmp_path / "csv")
    jobs.ingest(spark, table_path(sf001, "discharge_lines"), out, layout)
    via_csv = prepare_cohort(jobs.read_ingested(spark, out, layout)).select(*cohort_from_lines(spark, sf001).columns)
    direct = cohort_from_lines(spark, sf001)
    assert via_csv.exceptAll(direct).count() == 0 and direct.exceptAll(via_csv).count() == 0


def test_arrival_lag_by_quarter_against_brute_force(spark, sf001):
    import datetime as dt
    import math

    from chargewise.plans.lines import arrival_lag_by_quarter, lines
    from chargewise.sources.deliveries import first_arrival_lines
    from chargewise.sources.fixed_width import field_text, read_layout

    layout = read_layout(spark, sf001)
    rows = first_arrival_lines(lines(spark, sf001)).select(
        "file_name", "arrived_at", field_text(layout.field("YEAR")).alias("y"), field_text(layout.field("DQTR")).alias("q")
    ).collect()
    groups = {}
    for r in rows:
        if r.y and r.q and len(r.y) == 4 and r.y.isdigit() and r.q in {"1", "2", "3", "4"}:
            y, q = int(r.y), int(r.q)
            end = (dt.date(y + (q == 4), 1 if q == 4 else 3 * q + 1, 1) - dt.timedelta(days=1))
            groups.setdefault((y, q), []).append(((r.arrived_at.date() - end).days, r.file_name))
        else:
            groups.setdefault((None, None), []).append((None, r.file_name))
    got = {(r.YEAR, r.DQTR): r for r in arrival_lag_by_quarter(spark, sf001).collect()}
    assert set(got) == set(groups) and sum(r.lines for r in got.values()) == len(rows)
    invalid, r = groups.pop((None, None)), got[None, None]
    assert (r.lines, r.files) == (len(invalid), len({f for _, f in invalid}))
    assert r.min_lag_days is r.p50_lag_days is r.p90_lag_days is r.max_lag_days is None
    for key, items in groups.items():
        lags = sorted(x for x, _ in items)
        r = got[key]
        assert (r.lines, r.files) == (len(items), len({f for _, f in items}))
        assert (r.min_lag_days, r.max_lag_days) == (lags[0], lags[-1])
        n = len(lags)
        for p, est in ((0.5, r.p50_lag_days), (0.9, r.p90_lag_days)):
            tol = max(1, math.ceil(0.01 * n))
            assert sum(v < est for v in lags) + 1 - tol <= p * n <= sum(v <= est for v in lags) + tol


def test_ingest_reads_plain_fixed_width_text_files(spark, tmp_path):
    # Fixed-width files below are made up for the test.
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "core_a.asc").write_text(
        render_line({"KEY_NIS": "1", "CODE": "Z38", "N": "5"}, LAYOUT, ["CODE"]) + "\n"
        + render_line({"KEY_NIS": "2", "CODE": "O80", "N": None}, LAYOUT, ["CODE"]) + "\n"
    )
    (landing / "core_b.asc").write_text(render_line({"KEY_NIS": "3", "CODE": "Z3801", "N": "7"}, LAYOUT, ["CODE"]) + "\r\n")
    out = str(tmp_path / "csv")
    jobs.ingest(spark, str(landing), out, LAYOUT, source_format="text")
    back = sorted(tuple(r) for r in jobs.read_ingested(spark, out, LAYOUT).collect())
    assert back == [("1", "Z38", "5"), ("2", "O80", None), ("3", "Z3801", "7")]


def test_first_rows_is_repeatable(spark):
    from chargewise.operators.features import first_rows

    df = spark.range(1000).selectExpr("cast(id * 7919 % 1000 as string) as k")
    a = [r.k for r in first_rows(df.repartition(5), 10, ["k"]).collect()]
    b = [r.k for r in first_rows(df.repartition(3), 10, ["k"]).collect()]
    assert a == b == sorted(r.k for r in df.collect())[:10]


def test_command_line_ingests_arrivals(spark, tmp_path, sf001):
    from chargewise.sources.tables import table_path

    landing = tmp_path / "landing"
    # Whole table as one landed file of deliveries.
    spark.read.parquet(table_path(sf001, "discharge_lines")).coalesce(1).write.parquet(str(landing / "part"))
    state = str(tmp_path / "state")
    args = ["ingest-on-arrival", "--landing", str(landing), "--state", state,
            "--layout", table_path(sf001, "layout_fields")]
    assert jobs.main(args) == 0
    assert jobs.main(args) == 0
    from chargewise.sources.fixed_width import read_layout
    from chargewise.streaming.arrivals import ingest_on_arrival

    rows = ingest_on_arrival(spark, str(landing), state, read_layout(spark, sf001)).count()
    from chargewise.sources.deliveries import first_arrival_lines

    assert rows == first_arrival_lines(spark.read.parquet(table_path(sf001, "discharge_lines"))).count()


def test_run_analysis_writes_a_named_result(spark, sf001, tmp_path):
    from chargewise.plans.records import cohort_charges_by_diagnosis

    names = jobs.analyses()
    assert {"cohort_charges_by_diagnosis", "hospital_volume", "score_requests", "approx_top_procedures"} <= set(names)
    out = str(tmp_path / "out")
    assert jobs.main(["run-analysis", "--name", "cohort_charges_by_diagnosis", "--data", sf001, "--output", out]) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in cohort_charges_by_diagnosis(spark, sf001).collect())
    with pytest.raises(ValueError, match="unknown analysis"):
        jobs.run_analysis(spark, "no_such_analysis", sf001, out)


def test_work_folders_live_under_the_checkpoint_folder(spark):
    from chargewise.session import fresh_path, shared_root, work_path

    root = shared_root(spark)
    assert spark.sparkContext.getCheckpointDir() is not None
    assert work_path(spark, "models", "Z38") == f"{root}/models/Z38"
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b and a.startswith(f"{root}/runs/x-")
