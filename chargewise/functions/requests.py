"""Checks on prediction requests.

A request body is good when it is a JSON object whose ``data`` member is a string
of comma-separated decimal numbers (white space around each is ignored; NaN and
infinities are refused), as many as the model has feature slots. Otherwise the
reason is the first that applies of ``invalid_json`` (also a NULL body),
``no_data`` (no ``data`` member, or not a string), ``bad_value`` and ``wrong_width``.
Parsing uses Spark's JSON variant functions, so it stays inside the JVM. They stop after
the first value, so a body is parsed as the first of two array elements; the second, a hash of
the body, is only found if nothing but one value stands before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INVALID_JSON, NO_DATA, BAD_VALUE, WRONG_WIDTH = "invalid_json", "no_data", "bad_value", "wrong_width"

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def check_bodies(requests: DataFrame, width: int) -> DataFrame:
    """``requests`` without ``body`` but with ``values``, the numbers as ``array<double>`` when the
    request is good (else NULL), and ``error``, the reason it is not (else NULL).

    Each step is a projection of its own: a result that the next one uses several times is
    then computed once."""
    kept = [c for c in requests.columns if c != "body"]
    end = F.xxhash64("body")
    parsed = requests.select(*kept, end.alias("_end"), F.try_parse_json(F.concat(F.lit("["), "body", F.lit(","), end, F.lit("]"))).alias("_json"))
    whole = F.coalesce(F.try_variant_get("_json", "$[1]", "long") == F.col("_end"), F.lit(False))
    member = F.try_variant_get("_json", "$[0].data", "variant")
    data = F.when(whole & (F.schema_of_variant(member) == "STRING"), member.cast("string"))
    fields = parsed.select(*kept, whole.alias("_whole"), F.split(data, ",", -1).alias("_parts"))
    numbers = F.transform("_parts", lambda x: F.when(x.rlike(NUMBER_PATTERN), x.try_cast("double")))
    typed = fields.select(*kept, "_whole", numbers.alias("_numbers"))
    error = (
        F.when(~F.col("_whole"), F.lit(INVALID_JSON))
        .when(F.col("_numbers").isNull(), F.lit(NO_DATA))
        .when(F.exists("_numbers", lambda x: x.isNull() | (F.abs(x) == float("inf"))), F.lit(BAD_VALUE))
        .when(F.size("_numbers") != width, F.lit(WRONG_WIDTH))
    )
    checked = typed.select(*kept, "_numbers", error.alias("error"))
    return checked.select(*kept, F.when(F.col("error").isNull(), F.col("_numbers")).alias("values"), "error")
