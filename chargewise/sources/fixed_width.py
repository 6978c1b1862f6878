"""Fixed-width record layouts and the parser that cuts text lines into fields.

A layout is a small list of ``(field_no, field_name, start_pos, width)`` entries;
it is read once on the driver and turned into one ``select`` whose expressions
run in generated code on the executors. Parsing never rejects a line:

* positions are 1-based and count characters, not bytes, so a multi-byte
  character shifts no later field;
* leading and trailing spaces are removed, tabs and inner spaces are kept;
* an empty result, or a field past the end of a short line, is NULL;
* text after the last field (junk, a carriage return) is ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargewise.sources.tables import LAYOUT_FIELDS, read_table


@dataclass(frozen=True)
class Field:
    no: int
    name: str
    start: int
    width: int

    @property
    def end(self) -> int:
        return self.start + self.width - 1


@dataclass(frozen=True)
class Layout:
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def record_length(self) -> int:
        return max(f.end for f in self.fields)

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(f"layout has no field {name!r}")

    def schema(self) -> T.StructType:
        """All fields as nullable strings, in layout order."""
        return T.StructType([T.StructField(n, T.StringType(), True) for n in self.names])

    def select(self, names: Iterable[str]) -> Layout:
        wanted = set(names)
        return Layout(tuple(f for f in self.fields if f.name in wanted))


def layout_from_frame(layout_df: DataFrame) -> Layout:
    """Collect a layout table (field_no, field_name, start_pos, width) in field order."""
    rows = layout_df.select("field_no", "field_name", "start_pos", "width").orderBy("field_no").collect()
    if not rows:
        raise ValueError("layout is empty")
    return Layout(tuple(Field(int(r[0]), str(r[1]), int(r[2]), int(r[3])) for r in rows))


def read_layout(spark: SparkSession, data_dir: str) -> Layout:
    return layout_from_frame(read_table(spark, data_dir, LAYOUT_FIELDS))


def field_text(field: Field, value: str | Column = "value") -> Column:
    """One field of a line: characters start..end, spaces trimmed, empty meaning NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return F.nullif(F.trim(F.substring(v, field.start, field.width)), F.lit(""))


def _parts(fields: Sequence[Field], size: int = 10) -> list[tuple[Field, list[Field]]]:
    """The fields in runs of ``size``: the part of the line that holds a run, and the run's fields
    with their places in that part. Finding a character's place means counting from the start,
    so a field is found sooner in its part than in the line."""
    found = []
    for i in range(0, len(fields), size):
        run = fields[i : i + size]
        start = max(1, min(f.start for f in run))
        part = Field(len(found), f"_part{len(found)}", start, max(f.end for f in run) - start + 1)
        found.append((part, [Field(f.no, f.name, f.start - start + 1, f.width) for f in run]))
    return found


def parse_lines(
    lines: DataFrame,
    layout: Layout,
    keep: Sequence[str] = (),
    fields: Sequence[str] | None = None,
    value: str = "value",
) -> DataFrame:
    """Cut each line into named string columns (all layout fields unless ``fields`` is given).

    ``keep`` names input columns carried through in front of the fields. Only the
    fields a later step uses are computed, because Catalyst prunes the rest.
    """
    chosen = layout.fields if fields is None else tuple(layout.field(n) for n in fields)
    parts = _parts(chosen)
    cut = lines.select(*keep, *[F.substring(value, part.start, part.width).alias(part.name) for part, _ in parts])
    return cut.select(*keep, *[field_text(f, part.name).alias(f.name) for part, run in parts for f in run])


def parse_long(lines: DataFrame, layout: Layout, keep: Sequence[str] = (), value: str = "value") -> DataFrame:
    """One row per line and field: ``keep`` columns, field_no, field_name and value.

    Lines are repeated for each part of the layout and then for each of its fields. Both are
    narrow per-row operations: no shuffle, rows stay where they were read.
    """
    place = lambda f: [F.lit(f.start).alias("_start"), F.lit(f.width).alias("_width")]
    name = lambda f: [F.lit(f.no).cast("bigint").alias("field_no"), F.lit(f.name).alias("field_name")]
    parts = F.array(
        *[F.struct(*place(part), F.array(*[F.struct(*name(f), *place(f)) for f in run]).alias("_run")) for part, run in _parts(layout.fields)]
    )
    cut = lambda text: F.substring(text, F.col("_start"), F.col("_width"))
    by_part = lines.select(*keep, F.col(value).alias("_line"), F.inline(parts)).select(*keep, cut("_line").alias("_part"), "_run")
    return by_part.select(*keep, "_part", F.inline("_run")).select(
        *keep, "field_no", "field_name", F.nullif(F.trim(cut("_part")), F.lit("")).alias("value")
    )


def render_line(values: dict[str, str | None], layout: Layout, left_aligned: Iterable[str] = ()) -> str:
    """Render one record as a fixed-width line: numbers right-justified, codes left-justified.

    Used to write test files and to round-trip records; a missing value is all spaces.
    """
    left = set(left_aligned)
    out = []
    for f in layout.fields:
        v = values.get(f.name)
        v = "" if v is None else str(v)
        if len(v) > f.width:
            raise ValueError(f"value {v!r} does not fit field {f.name} of width {f.width}")
        out.append(v.ljust(f.width) if f.name in left else v.rjust(f.width))
    return "".join(out)


def check_layout(layout_df: DataFrame, expected_length: int) -> DataFrame:
    """Validate a layout table: one row with field count, record length, gaps,
    overlaps, duplicate names, first start and an overall ``ok`` flag.

    Each field is paired with the one numbered before it by an equi-join on
    ``field_no = field_no + 1``, and name repeats come from a window per name, so
    one aggregate computes everything and no step gathers the table into one task.
    """
    f = layout_df.select("field_no", "field_name", "start_pos", "width")
    prev = f.select(
        (F.col("field_no") + 1).alias("field_no"),
        (F.col("start_pos") + F.col("width") - 1).alias("prev_end"),
    )
    by_name = Window.partitionBy("field_name")
    paired = f.join(prev, "field_no", "left").withColumn("name_uses", F.count("*").over(by_name))
    out = paired.agg(
        F.count("*").alias("n_fields"),
        F.max(F.col("start_pos") + F.col("width") - 1).cast("int").alias("record_length"),
        F.count_if(F.col("start_pos") > F.col("prev_end") + 1).alias("gaps"),
        F.count_if(F.col("start_pos") <= F.col("prev_end")).alias("overlaps"),
        F.count_distinct(F.when(F.col("name_uses") > 1, F.col("field_name"))).alias("duplicate_names"),
        F.min("start_pos").cast("int").alias("first_start"),
    )
    return out.withColumn(
        "ok",
        (F.col("gaps") == 0)
        & (F.col("overlaps") == 0)
        & (F.col("duplicate_names") == 0)
        & F.coalesce(F.col("first_start") == 1, F.lit(False))
        & F.coalesce(F.col("record_length") == expected_length, F.lit(False)),
    )
