"""Every column of the text analyses against plain Python, on a folder of documents made up for
this test: copies, edited copies, shared passages, null and empty texts."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from chargewise.llm import bpe, packing, passages, quality, sharding, simhash

WORD = "[^\x20\x09-\x0d]+"


def _texts():
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(500)]
    prose = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ".\n", " # "]) for _ in range(n))
    passage = prose(60)
    texts = [prose(rng.randrange(5, 150)) for _ in range(25)] + [f"{prose(20)} {passage} {prose(20)}" for _ in range(4)]
    texts += [texts[0], texts[0].upper(), texts[1] + " end", "same line here\n" * 12, None, "", " \n", "Ünï – 5€ 中"]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("documents")
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    return str(path)


def _rows(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_quality_ledger(spark, folder, texts):
    ledger = quality.quality_ledger(spark, folder)
    want = {}
    for i, text in texts.items():
        words = re.findall(WORD, text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)})
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        symbols = len(re.findall("[#*$%&|<>]", text or ""))
        want[i] = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed)
    assert _rows(ledger, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want
    left = {r.doc_id for r in quality.reject_low_quality(spark.read.parquet(f"{folder}/documents.parquet")).collect()}
    kept = {i for i, (k,) in _rows(ledger, "kept").items() if k}
    assert kept == left and not any(want[i][-1] for i in kept) and len(kept) > 10


def test_simhash_components(spark, folder, texts):
    marks = {}
    for i, text in texts.items():
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        marks[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    least = dict(zip(marks, marks))
    for _ in marks:
        least = {i: min(least[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 3) for i in marks}
    got = _rows(simhash.simhash_components(spark, folder), "fingerprint", "component_id")
    assert got == {i: (f"{marks[i]:016x}", least[i]) for i in marks} and len(set(least.values())) < len(marks)


def test_passage_dedup(spark, folder, texts):
    split = {i: re.findall(WORD, t or "") for i, t in texts.items()}
    first, want = {}, {}
    for i, words in split.items():
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                gone |= set(range(k, k + 50))
        want[i] = (len(words), len(gone), _sha(" ".join(w for k, w in enumerate(words) if k not in gone)))
    assert _rows(passages.passage_dedup(spark, folder), "n_words", "n_removed", "kept_sha256") == want
    assert sum(n > 0 for _, n, _ in want.values()) >= 4


def test_token_digests_and_packed_pieces(spark, folder, texts):
    library = bpe.encoder(bpe.default_vocabulary()).library
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    raw = {i: np.array(x, "<u4").tobytes() for i, x in ids.items()}
    want = {i: (len(x), hashlib.sha256(raw[i]).hexdigest(), _sha(library.decode(x, skip_special_tokens=False))) for i, x in ids.items()}
    assert _rows(bpe.token_digests(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == want
    pieces = packing.packed_pieces(spark, folder).collect()
    for p in pieces:
        own = np.array([*ids[p.doc_id], packing.SEPARATOR], "<u4")
        assert (p.doc_tokens, p.ids_crc32) == (len(own), zlib.crc32(own[p.start : p.start + p.length].tobytes()))
    assert sum(p.length for p in pieces) == sum(len(x) + 1 for x in ids.values())


def test_balanced_shards(spark, folder, texts):
    got = _rows(sharding.balanced_shards(spark, folder), "size", "text_crc32", "law", "grown_shard")
    raw = {i: (t or "").encode() for i, t in texts.items()}
    assert got == {i: (len(x) + 16, zlib.crc32(x), "bytes", None) for i, x in raw.items()}
