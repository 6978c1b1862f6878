"""Spelling variants against plain Python, on words and texts made up for these tests."""

import random

from chargewise.llm import spelling


def _near(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts):
    near = {w: [x for x in counts if _near(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: f for w, f in best.items() if counts[f] >= spelling.FACTOR * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    counts = {"".join(rng.choices("abé", k=rng.randrange(1, 7))): rng.choice([1, 2, 5, 25, 125, 9000]) for _ in range(400)}
    counts |= {"aaaa": 7, "aaaaa": 40, "中文字": 1, "中字": 5, "中文": 5, "": 3, "z" * 30_000: 1, "z" * 30_001: 6}
    rows = [*counts.items(), (None, 5), ("null", None)]
    got = spelling.group_variants(spark.createDataFrame(rows, "word string, n long").repartition(7)).collect()
    assert len(got) == len(counts) and {tuple(r) for r in got} == _expected(counts)


def test_chains_of_forms_end_at_the_last(spark):
    words = ["a" * 10 + "b" * i for i in range(9)]
    counts = {w: 5**i for i, w in enumerate(words)}
    got = spelling.group_variants(spark.createDataFrame([*counts.items()], "word string, n long")).collect()
    assert {r.word: r.root for r in got} == dict.fromkeys(words, words[-1])


def test_words_are_whole_runs_of_letters(spark):
    rows = [(1, "House-house HOUSES été ÉTÉ a1houses"), (2, "houses,houseſ"), (3, None), (4, ""), (None, "houses")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "n")
    assert dict(map(tuple, spelling.count_words(docs, 3, 1).collect())) == {"house": 3, "houses": 4, "été": 1, "ÉtÉ": 1}
    assert dict(map(tuple, spelling.count_words(docs, 6, 4).collect())) == {"houses": 4}


def test_no_words(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.group_variants(spelling.count_words(docs)).count() == 0
