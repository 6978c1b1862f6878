"""How fields of the record relate to each other and to the charge: dependence between coded
fields, fields that tell dear from cheap stays, diagnoses that come together."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewise import presets as P
from chargewise.functions.codes import category, contains_code, single_code
from chargewise.functions.numeric import all_valid
from chargewise.operators.cohort import valid_stays
from chargewise.operators.outliers import joint_outliers
from chargewise.plans.cohort_sql import SINGLE, VALID, Z38
from chargewise.plans.records import records, z38_cohort
from chargewise.session import fresh_path

#: All diagnosis slots of a record.
DIAGNOSES = tuple(f"I10_DX{i}" for i in range(1, 31))

#: What a stay is measured by when unusual ones are looked for: charge, days, diagnoses, procedures.
STAY_MEASURES = ("TOTCHG", "LOS", "I10_NDX", "I10_NPR")


def chi_square_tail(value: float, degrees: int) -> float:
    """The chance that a chi-square variable reaches ``value``: a regularised incomplete gamma
    function, by its series below the mean and by a continued fraction above."""
    a, x = degrees / 2, value / 2
    if x <= 0:
        return 1.0
    scale = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x < a + 1:
        n, term = a, 1 / a
        total = term
        while term > total * 1e-17:
            n += 1
            term *= x / n
            total += term
        return 1 - scale * total
    step, b = 0, x + 1 - a
    c, d = math.inf, 1 / b
    fraction, change = d, 0.0
    while abs(change - 1) > 1e-15:
        step += 1
        factor = step * (a - step)
        b += 2
        d = 1 / (b + factor * d)
        c = b + factor / c
        change = c * d
        fraction *= change
    return scale * fraction


def chi_square_limit(chance: float, degrees: int) -> float:
    """The value that a chi-square variable exceeds with the given chance, by bisection."""
    low, high = 0.0, 1.0
    while chi_square_tail(high, degrees) > chance:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_tail(middle, degrees) > chance else (low, middle)
    return high


def associations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Chi-square test of independence and Cramér's V for every pair of columns, NULL being a
    value. Where a column has one value only, nothing but the degrees of freedom is defined.

    Rows are counted per combination of all columns first, so the pairs cost little more than
    one of them, and a frequent value is one row per task. Empty cells add their expected count,
    which is why they need not exist: the sum over all cells is n * (sum of o^2 / (r * c) - 1)."""
    cells = df.groupBy(*columns).agg(F.count("*").alias("_rows"))
    pairs = F.array(
        *[
            F.struct(F.lit(a).alias("first"), F.lit(b).alias("second"), F.struct(F.col(a).alias("v")).alias("x"), F.struct(F.col(b).alias("v")).alias("y"))
            for a, b in combinations(columns, 2)
        ]
    )
    counts = cells.select("_rows", F.inline(pairs)).groupBy("first", "second", "x", "y").agg(F.sum("_rows").alias("o"))
    of = lambda side: F.sum("o").over(Window.partitionBy("first", "second", side)).cast("double")
    sums = counts.select("first", "second", "x", "y", "o", of("x").alias("r"), of("y").alias("c")).groupBy("first", "second").agg(
        F.sum("o").alias("n"),
        F.sum(F.col("o") / F.col("r") * F.col("o") / F.col("c")).alias("share"),
        F.count_distinct("x").alias("xs"),
        F.count_distinct("y").alias("ys"),
    )
    found = []
    for row in sums.collect():  # one row per pair of columns
        degrees = (row["xs"] - 1) * (row["ys"] - 1)
        tested: tuple = (None, degrees, None, None)
        if degrees:
            chi_square = max(row["n"] * (row["share"] - 1), 0.0)
            strength = math.sqrt(chi_square / (row["n"] * (min(row["xs"], row["ys"]) - 1)))
            tested = (chi_square, degrees, chi_square_tail(chi_square, degrees), strength)
        found.append((row["first"], row["second"], *tested))
    return df.sparkSession.createDataFrame(
        found, "first string, second string, chi_square double, degrees bigint, p_value double, cramers_v double"
    )


def feature_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the charge model's coded inputs depend on each other, over the cohort."""
    return associations(z38_cohort(spark, data_dir), P.CATEGORICAL_FEATURES)


CHARGE_DRIVERS_SQL = f"""
WITH cohort AS (SELECT DISTINCT * FROM discharge_records WHERE {SINGLE} AND {Z38} AND {VALID}),
ranked AS (
    SELECT *, rank() OVER (ORDER BY CAST(TOTCHG AS DOUBLE)) + (count(*) OVER (PARTITION BY CAST(TOTCHG AS DOUBLE)) - 1) / 2
              - (count(*) OVER () + 1) / 2 AS place, count(*) OVER () AS n
    FROM cohort
), cells AS (
    SELECT * FROM (SELECT * EXCLUDE (TOTCHG) FROM ranked)
    UNPIVOT INCLUDE NULLS (v FOR field IN (COLUMNS(* EXCLUDE (place, n))))
), others AS (
    SELECT field, v, place, n, count(*) OVER w AS m, (sum(place) OVER w - place) / nullif(count(*) OVER w - 1, 0) AS alike,
           -place / nullif(n - 1, 0) AS rest
    FROM cells WINDOW w AS (PARTITION BY field, v)
)
SELECT field, count(DISTINCT coalesce('=' || v, '')) AS distinct_values,
       CASE WHEN count(DISTINCT coalesce('=' || v, '')) BETWEEN 2 AND any_value(n) - 1
            THEN sum((place - coalesce(alike, rest)) ** 2) / nullif(sum((place - rest) ** 2), 0) END AS unexplained
FROM others GROUP BY field
"""


def drivers(rows: DataFrame, target: str) -> DataFrame:
    """How well each other column's values tell the order of ``target``, a number.

    ``unexplained`` compares two guesses of a row's rank: the mean rank of the other rows with the
    same value, and that of all other rows. The squared errors of both follow from the count, sum
    and sum of squares per value, so no row meets another, whatever a value's share of the rows."""
    fields = [c for c in rows.columns if c != target]
    # One row per distinct amount, however many rows there are, so one task can rank them.
    amounts = rows.groupBy(F.col(target).alias("_amount")).agg(F.count("*").alias("_m"))
    upto = F.sum("_m").over(Window.orderBy("_amount"))
    total = F.sum("_m").over(Window.orderBy("_amount").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    places = amounts.select("_amount", (upto - (F.col("_m") - 1) / 2 - (total + 1) / 2).alias("_place"))
    cells = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in fields])
    values = (
        rows.join(places, F.col(target) == F.col("_amount"))
        .select("_place", F.inline(cells))
        .groupBy("field", "value")
        .agg(F.count("*").alias("m"), F.sum("_place").alias("s"), F.sum(F.col("_place") * F.col("_place")).alias("q"))
    )
    # Leaving a row out of a mean over m rows stretches its distance by m / (m - 1).
    stretch = lambda m: F.pow(m / (m - 1), F.lit(2))
    n = F.sum("m")
    alone = F.col("m") == 1
    near = F.when(~alone, stretch(F.greatest("m", F.lit(2))) * (F.col("q") - F.col("s") * F.col("s") / F.col("m")))
    found = values.groupBy("field").agg(
        F.count("*").alias("distinct_values"),
        n.alias("n"),
        F.coalesce(F.sum(near), F.lit(0.0)).alias("near"),
        F.coalesce(F.sum(F.when(alone, F.col("q"))), F.lit(0.0)).alias("single"),
        F.sum("q").alias("all"),
    )
    unexplained = (F.col("near") + stretch(F.col("n")) * F.col("single")) / (stretch(F.col("n")) * F.col("all"))
    defined = (F.col("distinct_values") >= 2) & (F.col("distinct_values") < F.col("n")) & (F.col("all") > 0)
    names = rows.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, fields))).alias("field"))
    return names.join(found, "field", "left").select(
        "field", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), F.when(defined, unexplained).alias("unexplained")
    )


def charge_drivers(spark: SparkSession, data_dir: str, diagnosis: str = P.DEFAULT_DIAGNOSIS) -> DataFrame:
    """Every field of the record rated by how well its values tell dear from cheap cohort stays
    (0 fully, 1 or more not at all), to choose the inputs of the charge model."""
    cohort = records(spark, data_dir).where(single_code() & contains_code(diagnosis) & all_valid(P.VALIDATED_NUMERICS)).distinct()
    return drivers(cohort.withColumn(P.TARGET, F.col(P.TARGET).try_cast("double")), P.TARGET)


def _written(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _longer(sets: DataFrame) -> DataFrame:
    """Each set of ``items`` that a row has, longer by one item of ``rest``: what the row has after it."""
    added = sets.select("items", "rest", F.posexplode("rest").alias("place", "item"))
    return added.select(
        F.concat("items", F.array("item")).alias("items"), F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest")
    )


def frequent_groups(baskets: DataFrame, least_percent: int = 1) -> DataFrame:
    """Sets of two or more of a row's ``items`` (distinct, not NULL) that at least
    ``least_percent`` of the rows have together: ``items`` in order, ``rows`` and ``lift``, how many
    times as frequent the set is as independent items would make it.

    A set can only be frequent if it is without its last item, so each pass over the rows makes the
    frequent sets found before longer by one item. Rows stay where they are and only the counts of
    sets are shuffled; how many sets can be frequent does not depend on the number of rows. The
    rows are written once to the shared folder, as every pass reads them."""
    baskets = _written(baskets.select("items"), "baskets")
    n = baskets.count()

    def frequent(sets: DataFrame) -> DataFrame:
        counts = sets.groupBy("items").agg(F.count("*").alias("freq"))
        return _written(counts.where(F.col("freq") * 100 >= n * least_percent), "frequent-sets")

    single = frequent(baskets.select(F.explode("items").alias("item")).select(F.array("item").alias("items")))
    common = [row["items"][0] for row in single.collect()]
    rest = F.sort_array(F.filter("items", lambda item: item.isin(common)))
    held = _longer(baskets.select(F.array().cast("array<string>").alias("items"), rest.alias("rest")))
    sets = single
    while True:
        longer = _longer(held)
        found = frequent(longer)
        if found.isEmpty():
            break
        sets = sets.union(found)
        held = longer.join(found, "items", "left_semi")
    return (
        sets.where(F.size("items") > 1)
        .select("*", F.explode("items").alias("item"))
        .join(single.select(F.col("items")[0].alias("item"), (F.col("freq") / n).alias("share")), "item")
        .groupBy("items", "freq")
        .agg(F.product("share").alias("expected"))
        .select("items", F.col("freq").alias("rows"), (F.col("freq") / n / F.col("expected")).alias("lift"))
    )


def diagnosis_groups(spark: SparkSession, data_dir: str, least_percent: int = 1) -> DataFrame:
    """Diagnosis categories that often occur together in a stay, in groups of any size."""
    categories = F.array_distinct(F.array_compact(F.array(*map(category, DIAGNOSES))))
    stays = records(spark, data_dir).select(categories.alias("items")).where(F.size("items") > 0)
    return frequent_groups(stays, least_percent).select(F.col("items").alias("categories"), F.col("rows").alias("stays"), "lift")


def unusual_stays(spark: SparkSession, data_dir: str, chance: float = 0.001) -> DataFrame:
    """Stays whose charge, length and numbers of diagnoses and procedures are unusual together,
    to be reviewed before training. About ``chance`` of ordinary stays would be that far off.
    Only stays with valid measures are compared."""
    stays = valid_stays(records(spark, data_dir).select(P.KEY, P.FIRST_DIAGNOSIS, *STAY_MEASURES), STAY_MEASURES)
    return joint_outliers(stays, STAY_MEASURES, chi_square_limit(chance, len(STAY_MEASURES)))
