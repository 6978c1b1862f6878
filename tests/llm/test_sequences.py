"""Packing into the fewest sequences, on lengths and texts made up for these tests."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from chargewise.llm import sequences


def _counts(lengths, window):
    return np.bincount(lengths, minlength=window + 1)


def _plan(lengths, window):
    """The number of sequences of a plan that holds every piece once."""
    plan = sequences.plan_sequences(_counts(lengths, window), window)
    held = Counter()
    for configuration, times in plan.items():
        assert sum(configuration) <= window and times > 0
        held.update({n: k * times for n, k in Counter(configuration).items()})
    assert held == Counter(lengths)
    return plan.total()


def test_pieces_of_all_lengths_leave_little_room():
    rng = random.Random(1)
    lengths = [min(128, 1 + int(rng.expovariate(1 / 50))) for _ in range(20_000)]
    assert _plan(lengths, 128) <= 1.005 * sum(lengths) / 128


@pytest.mark.parametrize(
    ("lengths", "fewest"),
    [
        ([70] * 30_000, 30_000),  # no two fit together
        ([100] * 10_000 + [28], 10_000),  # one filler for all
        ([1] * 50_000, 391),
        ([44] * 20_000 + [50] * 10_000 + [31] * 10_000, 15_000),  # two long ones at most share a sequence
        ([128] * 7, 7),
        ([], 0),
    ],
)
def test_few_lengths(lengths, fewest):
    assert fewest <= _plan(lengths, 128) <= 1.01 * fewest


def test_program_uses_no_piece_twice():
    rng = np.random.default_rng(2)
    counts = np.r_[0, rng.integers(0, 900, 100), 0]
    used = np.zeros(102)
    for configuration, amount in sequences.solve_program(counts, 101).items():
        assert sum(configuration) <= 101
        np.add.at(used, list(configuration), amount)
    assert (used <= counts * (1 + 1e-9)).all() and used.sum() > 0.5 * counts.sum()


def test_every_token_lies_in_one_place(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["tree", "Häuser", "12", "…", "of\n"]) for _ in range(rng.randrange(120))) for _ in range(80)]
    texts += [None, "", "a<|endoftext|>b", " " * 400_000 + "x", texts[1], texts[1]]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(5)
    path = sequences.default_byte_vocabulary()
    library = sequences.ByteEncoder(path).library
    got = sequences.pack_into_fewest(docs, path, window=64).toPandas()
    for doc_id, text, _ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, sequences.SEPARATOR], "<u4")
        own = got[got["doc_id"].isna() if doc_id is None else got["doc_id"] == doc_id].sort_values("piece")
        assert b"".join(own["ids"]) == ids.tobytes()
        assert own["piece"].tolist() == list(range(len(own))) and set(own["length"].iloc[1:]) <= {64}
        assert own["start"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]
        assert own["ids_crc32"].tolist() == [zlib.crc32(x) for x in own["ids"]]
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 64


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sequences.pack_into_fewest(docs, sequences.default_byte_vocabulary()).count() == 0
