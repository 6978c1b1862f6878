"""Quality rules kept as a ledger: every rule is evaluated once per document and stored as
one bit beside the measurements it used. Policies and ablations then read only the ledger.

Everything runs as column expressions; no text is shuffled."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.llm.common import documents, let, split_words

#: Words in a window whose repetition counts as repeated text.
WINDOW = 5

#: Rule name -> condition under which a document fails it. A rule's bit is its position
#: here, so new rules go at the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "echoed_words": "5 * n_echoed_words > n_words",
}


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document, under a version name."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = list(RULES)
        return sum(1 << names.index(r) for r in self.rules)


#: The least that any policy asks for.
BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD = Policy("standard", tuple(RULES))


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a window found at two or more places of the text."""

    def marked(grams: Column) -> Column:
        by_hash = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

        def covered(s: Column) -> Column:
            twins = F.filter(
                s,
                lambda x, j: F.coalesce(x["g"] == F.get(s, j + 1)["g"], F.lit(False))
                | F.coalesce(x["g"] == F.get(s, j - 1)["g"], F.lit(False)),
            )
            starts = F.array_sort(F.transform(twins, lambda x: x["i"]))
            return F.aggregate(
                starts,
                F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
                lambda a: a["n"],
            )

        return let(by_hash, covered)

    grams = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]),
    )
    count = let(grams, lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), marked(g)).otherwise(F.lit(0)))
    return F.when(F.size(words) >= WINDOW, count).otherwise(F.lit(0))


def evaluate_rules(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ledger: ``doc_id``, the measurements and ``failed_rules``, one bit per rule,
    then the columns of the input named in ``keep``.

    A null or empty text has no words and measures zero. Repeated rows give repeated
    ledger rows, a null id stays null, other columns of the input play no part."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measured = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("d"))).alias("_lines"),
        let(
            split_words(text),
            lambda w: F.struct(
                F.size(w).alias("n"),
                _repeated_words(w).alias("repeated"),
                F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))).alias("echoed"),
            ),
        ).alias("_words"),
        *keep,
    ).select(
        "doc_id",
        F.col("_words.n").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.col("_lines.n") - F.col("_lines.d")).cast("long").alias("n_dup_lines"),
        F.col("_words.repeated").cast("long").alias("n_repeat_words"),
        F.col("_lines.n").cast("long").alias("n_lines"),
        F.col("_words.echoed").cast("long").alias("n_echoed_words"),
        *keep,
    )
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed.cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that only it rejects,
    which is what leaving the rule out would let in. One pass over the ledger, grouped by
    the bits alone, so at most 2^rules groups."""
    bits = F.col("failed_rules").bitwiseAND(F.lit(policy.mask)).alias("bits")
    groups = ledger.groupBy(bits).agg(F.count("*").alias("docs"))
    rule = F.explode(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in policy.rules])
    )
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        groups.select("bits", "docs", rule.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(hit, F.col("docs"))), F.lit(0)).alias("failing"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("docs"))), F.lit(0)).alias("only_this_rule"),
        )
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the standard policy for every document."""
    ledger = evaluate_rules(documents(spark, data_dir))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"),
        passes(STANDARD).alias("kept"),
        "n_lines", "n_echoed_words", "failed_rules", F.lit(STANDARD.version).alias("policy"),
    )


def reject_low_quality(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The documents that pass a policy, with all their columns."""
    rows = docs.select("doc_id", "text", F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return evaluate_rules(rows, keep=("row",)).where(passes(policy)).select("row.*")
