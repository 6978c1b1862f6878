"""Streams over landing files: first-arrival counting, restarts, exactly-once outputs."""

import datetime as dt

import pytest

from chargewise.sources.fixed_width import Field, Layout, render_line
from chargewise.streaming import arrivals as A

LAYOUT = Layout(
    (Field(1, "KEY_NIS", 1, 4), Field(2, "HOSP_NIS", 5, 3), Field(3, "TOTCHG", 8, 5))
)
T0, T1, T2 = dt.datetime(2017, 1, 1), dt.datetime(2017, 2, 1), dt.datetime(2017, 3, 1)


def _line(key, hosp, charge):
    return render_line({"KEY_NIS": key, "HOSP_NIS": hosp, "TOTCHG": charge}, LAYOUT)


def _land(spark, folder, name, rows):
    df = spark.createDataFrame(rows, A.LINE_SCHEMA)
    df.coalesce(1).write.parquet(f"{folder}/{name}")


# Delivered lines below are made up for the test.
FIRST = [
    ("f1", 1, T0, _line("1", "H1", "100")),
    ("f1", 1, T0, _line("1", "H1", "100")),
    ("f1", 2, T0, _line("2", "H1", "200")),
    ("f2", 1, T0, _line("3", "H2", "300")),
]
SECOND = [
    ("f1", 1, T1, _line("1", "H1", "999")),
    ("f3", 1, T1, _line("1", "H2", "150")),
    ("f3", 2, T1, _line("4", "", "400")),
]
THIRD = [("f3", 3, T2, _line("5", "H2", "500")), ("f4", 1, T2, _line("6", "H3", "600"))]


def test_first_arrival_only_and_restart_resumes(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _land(spark, landing, "a", FIRST)
    first = {r.HOSP_NIS: r.lines for r in A.stream_hospital_volume(spark, landing, state, LAYOUT).collect()}
    assert first == {"H1": 2, "H2": 1}
    _land(spark, landing, "b", SECOND)
    _land(spark, landing, "c", THIRD)
    A.stream_hospital_volume(spark, landing, state, LAYOUT)
    again = {r.HOSP_NIS: r.lines for r in A.stream_hospital_volume(spark, landing, state, LAYOUT).collect()}
    # f1's second delivery and f3's lines of T2 (its file was first seen at T1) add nothing.
    assert again == {"H1": 2, "H2": 2, None: 1, "H3": 1}


def test_ingest_on_arrival_appends_each_file_once(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _land(spark, landing, "a", FIRST)
    _land(spark, landing, "b", SECOND)
    out = A.ingest_on_arrival(spark, landing, state, LAYOUT)
    rerun = A.ingest_on_arrival(spark, landing, state, LAYOUT)
    rows = sorted((r.KEY_NIS, r.TOTCHG) for r in rerun.collect())
    assert rows == sorted((r.KEY_NIS, r.TOTCHG) for r in out.collect())
    assert rows == [("1", "100"), ("1", "150"), ("2", "200"), ("3", "300"), ("4", "400")]


@pytest.mark.parametrize(("rows", "shuffled"), [(FIRST[1:], False), (FIRST, True)])
def test_whole_lines_are_shuffled_only_to_remove_copies(spark, tmp_path, rows, shuffled):
    landing, plans = str(tmp_path / "landing"), []
    _land(spark, landing, "a", rows)

    def handle(lines, batch_id):
        assert lines.count() == 3
        plans.append(lines._jdf.queryExecution().executedPlan().toString())
        return {}

    A.run_arrivals(spark, landing, str(tmp_path / "state"), handle)
    assert ["hashpartitioning(" in p and "value" in p.split("hashpartitioning(")[1].split(")")[0] for p in plans] == [shuffled]


def test_copies_are_removed_from_whole_lines_once_per_batch(spark, tmp_path, monkeypatch):
    landing, plans, write = str(tmp_path / "landing"), {}, A.BatchOutputs.write
    _land(spark, landing, "a", FIRST)

    def noted(self, batch_id, outputs):
        plans.update({name: df._jdf.queryExecution().executedPlan().toString() for name, df in outputs.items()})
        write(self, batch_id, outputs)

    monkeypatch.setattr(A.BatchOutputs, "write", noted)
    assert A.ingest_on_arrival(spark, landing, str(tmp_path / "state"), LAYOUT).count() == 3
    shuffled = {name: [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "value#" in line] for name, plan in plans.items()}
    assert [name for name, lines in shuffled.items() if lines] == ["records"]
    assert not any("line_no" in plans[name] for name in ("files", "deliveries"))  # these come from the list of deliveries


def test_lines_without_number_file_or_arrival(spark, tmp_path):
    # Delivered lines below are made up for the test.
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    a, b, c, d = (_line(str(i), "H1", "100") for i in range(1, 5))
    _land(spark, landing, "a", [("f1", None, T0, a), ("f1", None, T0, a), (None, 1, T0, b), ("f1", 1, None, b), ("f1", 2, T0, c)])
    assert sorted(r.KEY_NIS for r in A.ingest_on_arrival(spark, landing, state, LAYOUT).collect()) == ["1", "3"]
    _land(spark, landing, "b", [("f1", 2, T0, c), ("f1", 3, T0, d), ("f1", None, T0, a)])
    assert sorted(r.KEY_NIS for r in A.ingest_on_arrival(spark, landing, state, LAYOUT).collect()) == ["1", "1", "3", "4"]


def test_stream_upsert_does_not_depend_on_batching(spark, tmp_path):
    one = str(tmp_path / "one")
    _land(spark, one, "all", FIRST + SECOND + THIRD)
    many = str(tmp_path / "many")
    for name, rows in (("a", FIRST), ("b", SECOND), ("c", THIRD)):
        _land(spark, many, name, rows)
    a = A.stream_upsert_stays(spark, one, str(tmp_path / "s1"), LAYOUT).select("KEY_NIS", "TOTCHG", "file_name")
    b = A.stream_upsert_stays(spark, many, str(tmp_path / "s2"), LAYOUT, files_per_batch=1).select(
        "KEY_NIS", "TOTCHG", "file_name"
    )
    assert sorted(a.collect()) == sorted(b.collect())
    got = {r.KEY_NIS: (r.TOTCHG, r.file_name) for r in b.collect()}
    assert got["1"] == ("150", "f3")


def test_running_counts_match_a_batch_count(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for name, rows in (("a", FIRST), ("b", SECOND), ("c", THIRD)):
        _land(spark, landing, name, rows)
    out = A.stream_invalid_counts(spark, landing, state, LAYOUT, numerics=("TOTCHG", "HOSP_NIS"))
    counts = {r.column: (r.lines, r.nulls, r.invalid) for r in out.collect()}
    assert counts == {"TOTCHG": (6, 0, 0), "HOSP_NIS": (6, 1, 5)}


def test_a_delivery_may_land_in_several_files_and_runs(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _land(spark, landing, "a", FIRST[:1])
    _land(spark, landing, "b", FIRST[1:2])
    A.ingest_on_arrival(spark, landing, state, LAYOUT, files_per_batch=1)
    _land(spark, landing, "c", FIRST[1:] + SECOND[:1])
    out = A.ingest_on_arrival(spark, landing, state, LAYOUT, files_per_batch=1)
    assert sorted((r.KEY_NIS, r.TOTCHG) for r in out.collect()) == [("1", "100"), ("2", "200"), ("3", "300")]


def test_a_replayed_batch_replaces_its_output(spark, tmp_path):
    out = A.BatchOutputs(spark, str(tmp_path / "out"))
    assert out.read("x", "x int").count() == 0
    for value in (1, 2):
        out.write(0, {"x": spark.createDataFrame([(value,)], "x int")})
    out.write(1, {"x": spark.createDataFrame([(3,)], "x int")})
    assert sorted(r.x for r in out.read("x", "x int").collect()) == [2, 3]
    assert [r.x for r in out.read("x", "x int", before=1).collect()] == [2]


def test_stays_after_each_delivery_equal_stepwise_upserts(spark):
    from chargewise.operators.upsert import stay_versions, stays_as_of

    rows = FIRST + SECOND + THIRD
    versions = stay_versions(spark.createDataFrame(rows, A.LINE_SCHEMA), LAYOUT)
    table = {}
    for time in (T0, T1, T2):
        for file_name, line_no, _, value in sorted((r for r in rows if r[2] == time), key=lambda r: (r[1], r[3], r[0])):
            table[value[:4].strip()] = (value[7:].strip(), file_name)
        got = {r.KEY_NIS: (r.TOTCHG, r.file_name) for r in stays_as_of(versions, LAYOUT, time).collect()}
        assert got == table


def test_text_landing_keeps_equal_lines_and_counts_each_file_once(spark, tmp_path):
    # Fixed-width files below are made up for the test.
    landing, state = tmp_path / "landing", str(tmp_path / "state")
    (landing / "day1").mkdir(parents=True)
    (landing / "day1" / "f1.asc").write_text((_line("1", "H1", "100") + "\n") * 2 + _line("2", "H1", "200") + "\rx\n")
    first = A.ingest_on_arrival(spark, str(landing), state, LAYOUT, landing_format="text")
    once = [("1", "100"), ("1", "100"), ("2", "200")]
    assert sorted((r.KEY_NIS, r.TOTCHG) for r in first.collect()) == once
    (landing / "day2").mkdir()
    (landing / "day2" / "f1.asc").write_text(_line("9", "H9", "900") + "\r\n")
    (landing / "day2" / "f2.asc").write_text(_line("3", "H2", "300") + "\r\n")
    again = A.ingest_on_arrival(spark, str(landing), state, LAYOUT, landing_format="text")
    assert sorted((r.KEY_NIS, r.TOTCHG) for r in again.collect()) == [*once, ("3", "300")]


def test_retraining_needs_new_lines(spark, tmp_path, monkeypatch):
    from chargewise.plans import jobs

    landing, state, built = str(tmp_path / "landing"), str(tmp_path / "state"), []
    _land(spark, landing, "a", FIRST)

    class Stopped(Exception):
        pass

    def build(spark, records, diagnosis, root):
        built.append(records.count())
        if built == [3, 5]:
            raise Stopped
        spark.range(1).write.mode("overwrite").parquet(f"{root}/{diagnosis}/metadata")

    def load(path):
        raise Stopped

    monkeypatch.setattr(jobs, "build_model", build)
    monkeypatch.setattr(jobs, "load_model", load)
    monkeypatch.setattr("chargewise.operators.cohort.prepare_cohort", lambda records, diagnosis: records)

    def run():
        with pytest.raises(Stopped):
            A.retrain_on_arrival(spark, landing, state, LAYOUT, str(tmp_path / "models"))
        return built

    assert run() == [3] and run() == [3]
    _land(spark, landing, "b", SECOND)
    assert run() == [3, 5]  # this training fails, so the next run repeats it
    assert run() == [3, 5, 5] and run() == [3, 5, 5]


def test_each_changed_charge_raises_one_alert(spark, tmp_path):
    # Delivered lines below are made up for the test.
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    runs = [
        FIRST,
        [("f1", 1, T1, _line("1", "H1", "999")), ("f3", 1, T1, _line("1", "H2", "150")), ("f3", 2, T1, _line("2", "H1", "200"))],
        [("f4", 1, T2, _line("1", "H1", "")), ("f4", 2, T2, _line("3", "H1", "1")), ("f4", 3, T2, _line("3", "H1", "300"))],
    ]
    raised = []
    for i, rows in enumerate(runs):
        _land(spark, landing, str(i), rows)
        for _ in range(2):  # a run without new files repeats nothing
            got = A.charge_correction_alerts(spark, landing, state, LAYOUT).collect()
        raised.append(sorted((r.KEY_NIS, r.corrected_at, r.old_charge, r.new_charge) for r in got))
    assert raised == [[], [("1", T1, "100", "150")], [("1", T1, "100", "150"), ("1", T2, "150", None)]]


def test_stay_periods_shuffle_and_sort_whole_lines(spark):
    from chargewise.operators.upsert import stay_periods, stay_versions

    lines = spark.createDataFrame(FIRST + SECOND, A.LINE_SCHEMA)
    plan = stay_periods(stay_versions(lines, LAYOUT), LAYOUT)._jdf.queryExecution().executedPlan().toString()
    cutting, moving = plan.split("Exchange", 1)[0], plan.split("Exchange", 1)[1]
    assert "HOSP_NIS" in cutting and "HOSP_NIS" not in moving
    assert cutting.count("+- Sort [") == 1 and cutting.index("+- Sort [") > cutting.rindex("HOSP_NIS")


def test_stay_periods_of_repeated_and_changed_lines(spark):
    from chargewise.operators.upsert import stay_periods, stay_versions

    # Delivered lines below are made up for the test.
    rows = [
        *[("f1", 1, T0, _line("1", "H1", "100"))] * 2,
        ("f1", 2, T0, _line("1", "H1", "")),
        ("f2", 1, T1, _line("1", "H1", "") + "text after the fields"),
        ("f3", 1, T2, _line("1", "", "")),
        ("f3", 2, T2, _line("", "H1", "5")),
        ("f3", 3, T2, None),
        ("f3", None, T2, _line("2", "H1", "7")),
        ("f4", 1, None, _line("2", "H1", "8")),
    ]
    periods = stay_periods(stay_versions(spark.createDataFrame(rows, A.LINE_SCHEMA), LAYOUT), LAYOUT)
    assert set(periods.columns) == {"valid_from", "valid_to", *LAYOUT.names}
    got = {(r.KEY_NIS, r.valid_from, r.valid_to, r.HOSP_NIS, r.TOTCHG) for r in periods.collect()}
    assert got == {("1", T0, T2, "H1", None), ("1", T2, None, None, None), ("2", None, T2, "H1", "8"), ("2", T2, None, "H1", "7")}
    assert periods.count() == 4
