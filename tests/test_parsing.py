"""Fixed-width parsing: positions, trimming, short and long lines, layout checks."""

from hypothesis import given, settings
from hypothesis import strategies as st

from chargewise.sources.fixed_width import Field, Layout, check_layout, parse_lines, parse_long, render_line

SMALL = Layout((Field(1, "A", 1, 3), Field(2, "CODE", 4, 5), Field(3, "N", 9, 4)))


def _parse(spark, values, layout=SMALL):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    return [tuple(r)[1:] for r in parse_lines(df, layout, keep=["i"]).orderBy("i").collect()]


def test_fields_are_cut_trimmed_and_blank_is_null(spark):
    assert _parse(spark, [" 12Z38  0042"]) == [("12", "Z38", "0042")]
    assert _parse(spark, ["   Z38     "]) == [(None, "Z38", None)]


def test_empty_and_all_space_lines_give_nulls(spark):
    assert _parse(spark, ["", "            "]) == [(None, None, None), (None, None, None)]


def test_short_line_truncates_the_cut_field_and_nulls_the_rest(spark):
    assert _parse(spark, [" 12Z3"]) == [("12", "Z3", None)]


def test_text_after_the_record_is_ignored(spark):
    assert _parse(spark, [" 12Z38     7junk junk", " 12Z38     7\r"]) == [("12", "Z38", "7")] * 2


def test_positions_count_characters_not_bytes(spark):
    assert _parse(spark, ["1é Z38  0042"]) == [("1é", "Z38", "0042")]


def test_tabs_and_inner_spaces_are_kept(spark):
    assert _parse(spark, ["\t1 Z 8  0042"]) == [("\t1", "Z 8", "0042")]


def test_long_format_has_one_row_per_line_and_field(spark):
    df = spark.createDataFrame([("f", 1, " 12Z38  0042")], "file_name string, line_no long, value string")
    rows = parse_long(df, SMALL, keep=["file_name", "line_no"]).collect()
    assert [(r.field_no, r.field_name, r.value) for r in rows] == [(1, "A", "12"), (2, "CODE", "Z38"), (3, "N", "0042")]


def test_full_width_record_with_distinct_values_in_every_field(spark, sf001):
    from chargewise.sources.fixed_width import read_layout

    layout = read_layout(spark, sf001)
    values = {f.name: f"{f.no % 10}" * f.width for f in layout.fields}
    line = render_line(values, layout)
    assert len(line) == 497
    df = spark.createDataFrame([(line,)], "value string")
    row = parse_lines(df, layout).first().asDict()
    assert row == values


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.text(alphabet="AZ09é-.", min_size=0, max_size=3),
            st.text(alphabet="AZ09é.\t", min_size=0, max_size=5),
            st.text(alphabet="0123456789", min_size=0, max_size=4),
        ),
        min_size=1,
        max_size=5,
    )
)
def test_render_then_parse_returns_the_fields(spark, records):
    def clean(v):
        v = v.strip(" ")
        return v or None

    lines = [render_line({"A": a, "CODE": c, "N": n}, SMALL, left_aligned=["CODE"]) for a, c, n in records]
    expected = [tuple(clean(v) for v in r) for r in records]
    assert _parse(spark, lines) == expected


def test_layout_check_flags_gaps_overlaps_and_duplicates(spark):
    good = spark.createDataFrame([(1, "A", 1, 3), (2, "B", 4, 2)], "field_no long, field_name string, start_pos int, width int")
    row = check_layout(good, 5).first()
    assert (row.n_fields, row.record_length, row.gaps, row.overlaps, row.duplicate_names, row.first_start, row.ok) == (
        2, 5, 0, 0, 0, 1, True,
    )
    bad = spark.createDataFrame(
        [(1, "A", 2, 3), (2, "B", 6, 2), (3, "B", 7, 2)], "field_no long, field_name string, start_pos int, width int"
    )
    row = check_layout(bad, 8).first()
    assert (row.gaps, row.overlaps, row.duplicate_names, row.first_start, row.ok) == (1, 1, 1, 2, False)


def test_layout_of_the_tables_is_valid(spark, sf001):
    from chargewise.plans.lines import layout_check

    assert layout_check(spark, sf001).first().ok is True


def test_parse_keeps_only_needed_fields_in_the_plan(spark, sf001, capsys):
    from chargewise.plans.lines import cohort_from_lines

    cohort_from_lines(spark, sf001).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "I10_DX30" not in plan and "PRDAY15" not in plan


def test_lines_are_cut_into_parts_before_fields(spark):
    layout = Layout(tuple(Field(i + 1, f"f{i}", 3 * i + 1, 3) for i in range(98)))
    text = "".join(f"{i:>3}" if i % 7 else "é  " for i in range(98))
    want = [str(i) if i % 7 else "é" for i in range(98)]
    lines = spark.createDataFrame([(text,), (text[:100],)], "value string")
    wide = parse_lines(lines, layout)
    short = [*want[:33], text[99], *[None] * 64]
    short[33] = short[33].strip() or None
    assert [list(r) for r in wide.collect()] == [want, short]
    long = [r["value"] for r in parse_long(lines, layout).collect()]
    assert long == want + short
    # Whole lines are repeated once for each part, not searched once for each field.
    plan = parse_long(lines, layout)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate inline") == 2
    # The same holds for named columns.
    plan = wide._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("substring(value") <= 10
