"""Text operators against plain Python versions, on small rows made up for these tests."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargewise.llm import bpe, language, licenses, lines, nearest, packing, passages, quality, sharding, simhash
from chargewise.llm.common import keyed
from chargewise.llm.components import connected_components

WORD = "[^\x20\x09-\x0d]+"
SCHEMA = "doc_id long, text string, lang string, row string, n_words string"


def _corpus():
    """Null and empty texts, null ids, repeated rows, copies, shared passages, one long text;
    ``row`` and ``n_words`` clash with names that the operators use."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) + ("\n" if rng.random() < 0.1 else "") for _ in range(n))
    shared, block = prose(70), "\n".join(prose(4).replace("\n", "") for _ in range(5))
    texts = [prose(rng.randrange(1, 200)) for _ in range(40)]
    texts += [f"{prose(9)} {shared}\t{prose(5)}" for _ in range(6)] + [f"{prose(9)}\n{block}\n\n{prose(9)}" for _ in range(6)]
    texts += [texts[3]] * 4 + [None, "", " \n\t", "one", "same line of text\n" * 40, "w " * 300, prose(6000)]
    rows = [(i, t, "en", "x", "y") for i, t in enumerate(texts)]
    return [*rows, rows[2], rows[44], (None, texts[5], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(_corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _order(doc_id):
    return -1 if doc_id is None else doc_id


def test_quality_measurements_and_ablation(corpus):
    ledger = quality.evaluate_rules(corpus)
    want = []
    for doc_id, text, *_ in _corpus():
        words = re.findall(WORD, text or "")
        grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        n = Counter(grams)
        repeated = {i + k for i, g in enumerate(grams) if n[g] > 1 for k in range(5)}
        full = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        want.append((doc_id, len(words), sum(map(len, words)), len(full) - len(set(full)), len(repeated), sum(a == b for a, b in zip(words, words[1:]))))
    got = [tuple(r) for r in ledger.select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "n_echoed_words").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)

    bits = [r.failed_rules & quality.STANDARD.mask for r in ledger.collect()]
    for row in quality.ablation(ledger, quality.STANDARD).collect():
        bit = 1 << list(quality.RULES).index(row.rule)
        assert (row.failing, row.only_this_rule) == (sum(bool(b & bit) for b in bits), sum(b == bit for b in bits))
    kept = quality.reject_low_quality(corpus)
    assert kept.columns == corpus.columns and kept.count() == sum(b == 0 for b in bits)


def test_repeated_line_runs_keep_their_first_copy(corpus):
    rows = sorted({(_order(i), t) for i, t, *_ in _corpus() if t is not None}, key=lambda x: x[0])
    full = {r: [(i, x) for i, x in enumerate(r[1].split("\n")) if re.search(WORD, x)] for r in rows}
    gone, length, more = {r: set() for r in rows}, 1, True
    before = {r: [0] * len(full[r]) for r in rows}
    while more:
        seen, more = set(), False
        for r in rows:
            for p in range(len(full[r]) - length + 1):
                run = tuple(x for _, x in full[r][p : p + length])
                more |= run in seen
                if run in seen:
                    before[r][p] = length
                    gone[r] |= {i for i, _ in full[r][p : p + length]}
                seen.add(run)
        length += 1
    got = lines.delete_repeated_lines(corpus).collect()
    assert len(got) == len(_corpus()) and any(gone.values())
    for r in got:
        if r.row["text"] is None:
            assert r.text is None and r.n_removed == 0
        elif r.doc_id is not None:
            lost, longest = gone[(r.doc_id, r.row["text"])], before[(r.doc_id, r.row["text"])]
            maximal = [n for n, last in zip(longest, [0, *longest]) if n > max(last - 1, 0)]
            assert (r.n_removed, r.n_runs, r.longest_run) == (len(lost), len(maximal), max(maximal, default=0))
            assert r.text == "\n".join(x for i, x in enumerate(r.row["text"].split("\n")) if i not in lost)


def test_short_repeated_lines_go_too(spark):
    rows = [(1, "Menu\n\nfirst text"), (2, "Menu\nsecond text\nMenu"), (3, "third text\n\nMenu")]
    got = lines.delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_removed, r.text) for r in got} == {1: (0, rows[0][1]), 2: (2, "second text"), 3: (1, "third text\n")}


@pytest.mark.parametrize(("length", "words"), [(3, 4), (7, 2), (5, 1)])
def test_repeated_runs_of_any_length_go_whole(spark, length, words):
    run = [" ".join(f"w{i}x{k}" for k in range(words)) for i in range(length)]
    rows = [(1, "\n".join(["one", *run, "two"])), (2, "\n".join(["three", *run, "four"]))]
    got = lines.delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_removed, r.text) for r in got} == {1: (0, rows[0][1]), 2: (length, "three\nfour")}


def test_maximal_line_runs_match_brute_force(spark):
    rng = random.Random(17)
    rows = [(i, "\n".join(rng.choices("abc", weights=(6, 2, 1), k=rng.randrange(0, 40)))) for i in range(60)]
    rows += [(60, rows[3][1]), (61, rows[3][1] + "\nz\n" + rows[9][1]), (62, "a\n" * 50), (62, "a\n" * 50), (63, rows[7][1])]
    seen, want = set(), {}
    for i, text in sorted(set(rows)):
        found, here = [], [x for x in text.split("\n") if x]
        for p in range(len(here)):
            n = 0
            for end in range(p + 1, len(here) + 1):
                if tuple(here[p:end]) in seen:
                    n = end - p
                seen.add((tuple(here[p:end])))
            found.append(n)
        maximal = [n for n, last in zip(found, [0, *found]) if n > max(last - 1, 0)]
        want[i] = (sum(n > 0 for n in found), len(maximal), max(maximal, default=0))
    got = lines.delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows) and {r.doc_id: (r.n_removed, r.n_runs, r.longest_run) for r in got} == want
    assert max(n for *_, n in want.values()) > 32


def test_repeated_passages_keep_their_first_copy(corpus):
    rows, first = _corpus(), {}
    split = [(i, re.findall(WORD, t or "")) for i, t, *_ in rows]
    for i, words in split:
        for p in range(len(words) - 49):
            if i is not None:
                first[tuple(words[p : p + 50])] = min(i, first.get(tuple(words[p : p + 50]), i))
    want = []
    for i, words in split:
        starts = [p for p in range(len(words) - 49) if i is not None and first[tuple(words[p : p + 50])] < i]
        lost = {p + k for p in starts for k in range(50)}
        want.append((i, len(words), len(lost), [w for p, w in enumerate(words) if p not in lost]))
    got = [(r.doc_id, r.n_words, r.n_removed, re.findall(WORD, r.text or "")) for r in passages.delete_repeated_passages(corpus).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert any(n for _, _, n, _ in want)


@pytest.mark.parametrize("window, group", [(5, 10_000), (20, 10_000), (20, 3), (50, 1)])
def test_passages_found_do_not_depend_on_how_the_tree_is_split(spark, window, group):
    """Few different words give deep trees, with many branches below each prefix."""
    rng = random.Random(window)
    phrases = [" ".join(rng.choices("abc", k=rng.randrange(3, 2 * window))) for _ in range(12)]
    rows = [(i // 2, " ".join(rng.choices(phrases, k=rng.randrange(1, 9)))) for i in range(60)]
    first, want = {}, {}
    for i, text in rows:
        words = text.split()
        for p in range(len(words) - window + 1):
            first.setdefault(tuple(words[p : p + window]), i)
    for i, text in rows:
        words = text.split()
        starts = {p for p in range(len(words) - window + 1) if first[tuple(words[p : p + window])] < i}
        if starts:
            want[i, text] = starts
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    keys = {(r.row_id, r.row_hash): (r.doc_id, r.text) for r in keyed(docs).collect()}
    got = passages.repeated_passages(docs, window, group).collect()
    assert {keys[r.row_id, r.row_hash]: {p for x in r.runs for p in range(x.start, x.start + x.suffixes)} for r in got} == want
    assert len(want) > 20


def test_repeated_rows_share_one_list_of_passages(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(1, " ".join(words)), *[(2, " ".join(["x", *words, "y"]))] * 300]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    runs = passages.repeated_passages(docs).collect()
    assert len(runs) == 1 and sum(r["suffixes"] for r in runs[0].runs) == 351
    got = passages.delete_repeated_passages(docs).groupBy("doc_id", "n_removed", "text").count().collect()
    assert {tuple(r) for r in got} == {(1, 0, rows[0][1], 1), (2, 400, "x y", 300)}


def test_simhash_components_equal_all_pairs(corpus):
    got = simhash.near_duplicates(corpus).collect()
    marks = sorted({r.fingerprint for r in got})
    group = {m: m for m in marks}
    for a in marks:
        for b in marks:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {m: new if g == old else g for m, g in group.items()}
    least = {}
    for r in got:
        if r.doc_id is not None:
            least[group[r.fingerprint]] = min(r.doc_id, least.get(group[r.fingerprint], r.doc_id))
    assert len(got) == len(_corpus())
    assert all(r.component_id == least.get(group[r.fingerprint]) for r in got)
    kept = simhash.drop_near_duplicates(corpus)
    assert kept.columns == corpus.columns and kept.count() == len(set(group.values()))


def test_unrelated_documents_with_null_or_equal_ids_all_stay(spark):
    rng = random.Random(8)
    texts = [" ".join(str(rng.random()) for _ in range(40)) for _ in range(8)]
    rows = [*zip([None] * 4 + [7] * 4, texts), (None, texts[0]), (9, texts[5])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted(texts)


@pytest.mark.parametrize("max_bits", [0, 1, 3, 5])
def test_anchors_miss_no_pair(spark, max_bits):
    rng = random.Random(max_bits)
    marks = [rng.getrandbits(64) for _ in range(30)]
    marks += [m ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 7))) for m in marks for _ in range(12)]
    signed = sorted({m - (1 << 64) if m >> 63 else m for m in marks})
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits}
    found = simhash.near_fingerprints(spark.createDataFrame([(m,) for m in signed], "fingerprint long"), max_bits)
    assert {tuple(r) for r in found.collect()} == want


def test_meeting_points_are_not_sent_to_every_executor(spark):
    pairs = simhash.near_fingerprints(spark.createDataFrame([(1,), (3,)], "fingerprint long"))
    assert [tuple(r) for r in pairs.collect()] == [(1, 3)]
    assert "BroadcastExchange" not in pairs._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "step", [lines.delete_repeated_lines, simhash.drop_near_duplicates, passages.delete_repeated_passages]
)
def test_tables_that_grow_with_the_documents_are_not_collected_in_the_driver(spark, step):
    """Small tables too: Spark would take the compressed size of a large one for a small one."""
    texts = ["a b c\nd e f", "a b c\ng h i", " ".join(map(str, range(60)))]
    found = step(spark.createDataFrame(list(enumerate([*texts, texts[2]])), "doc_id long, text string"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(3, 3), (None, 4), (50, 51), (51, 50)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 30)} | {50: 50, 51: 50}


def test_encoder_equals_the_library():
    ours = bpe.encoder(bpe.default_vocabulary())
    rng = random.Random(3)
    letters = [chr(c) for c in range(0x250)] + list("–’…Σς́中😀 　ﬁ")
    texts = ["".join(rng.choice(letters if rng.random() < 0.3 else "abcdefghiATHE 's12.,<|>") for _ in range(rng.randrange(80))) for _ in range(4000)]
    texts += ["", None, "<|endoftext|> x", "It's  THE end", "a\x1fb\x85c", "x" * 5000]
    want = ours.library.encode_batch([t or "" for t in texts], add_special_tokens=False)
    for text, got, right in zip(texts, ours.encode(texts), want):
        assert got.tolist() == right.ids, text
        assert ours.decode(got) == ours.library.decode(right.ids, skip_special_tokens=False)


def test_words_of_any_script_are_encoded_by_speculation():
    ours = bpe.WordEncoder(bpe.default_vocabulary())
    text = "Σίσυφος 5€ 中文 Привет<|endoftext|>😀 e\u0301t\u00e9"
    assert ours.encode([text])[0].tolist() == ours.library.encode(text, add_special_tokens=False).ids
    assert {"σίσυφος", "€", "中文", "привет", "😀", "été"} <= set(ours.words)


def test_packing_uses_each_token_once_without_padding(corpus):
    path = bpe.default_vocabulary()
    pieces = packing.pack_documents(corpus.where("doc_id is not null").dropDuplicates(["doc_id"]), path, window=256).collect()
    encoder = bpe.encoder(path)
    texts = {i: t for i, t, *_ in _corpus() if i is not None}
    for doc_id, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        ids = np.append(encoder.encode([text])[0], packing.SEPARATOR).astype("<u4").tobytes()
        assert b"".join(p.ids for p in own) == ids and all(p.ids_crc32 == zlib.crc32(p.ids) for p in own)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]]
        total = sum(n for _, n in own)
        assert total <= 256 and total & (total - 1) == 0


def test_closest_fill_equals_trying_all_choices():
    rng = random.Random(1)
    for _ in range(200):
        items = [rng.randrange(1, 40) for _ in range(rng.randrange(0, 9))]
        room = rng.randrange(1, 90)
        best = max(s for m in range(1 << len(items)) if (s := sum(n for i, n in enumerate(items) if m >> i & 1)) <= room)
        chosen = packing.closest_fill(Counter(items), sorted(set(items)), room)
        assert sum(chosen) == best and not Counter(chosen) - Counter(items)


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rng = random.Random(2)
    rows = [(i, "hot text" if i % 3 == 0 else "w " * rng.randrange(300)) for i in range(6000)] + [(None, None), (1, "w"), (1, "w")]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == len(rows) and len(sizes) == 8 and sizes.max() < 1.02 * sizes.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])


def test_shards_balance_bytes_tokens_and_rows(spark):
    rng = random.Random(8)
    texts = ["i " * rng.randrange(60) if rng.random() < 0.4 else "internationalization " * rng.randrange(1, 30) for _ in range(8000)]
    rows = [(i, "tiny" if i % 20 == 0 else f"{i} {t}") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sharding.shard_documents(docs, 8).toPandas()
    got["tokens"] = got["doc_id"].map({i: len(t.split()) for i, t in rows})
    sums = got.groupby("shard").agg(size=("size", "sum"), tokens=("tokens", "sum"), rows=("doc_id", "count"))
    assert (sums["size"].max() < 1.02 * sums["size"].mean()) and (sums.max() < 1.1 * sums.mean()).all()


def test_copies_that_fit_into_a_shard_share_one(spark):
    rows = [(i, f"text {i % 90} " * (1 + i % 6)) for i in range(630)] + [(1000 + i, "many copies") for i in range(100)]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4).toPandas()
    assert len(got) == len(rows) and got.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    syllables = {"aa": ["tha", "ing", "the", "ou"], "bb": ["sch", "ung", "ein", "ü"], "cc": ["que", "eau", "oi", "é"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(1, 4))) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(rng.choices(list(syllables), k=600))]
    rows += [(900, None, "aa"), (901, "12 !", "aa"), (None, text("aa"), None), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language.learn_languages(docs.where(~language.held_out()))
    got = language.identify_languages(docs, filters).join(docs, "doc_id").collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") and 0 <= r.score <= 1 for r in got)


def test_one_letter_is_enough_for_a_language():
    filters = language.LanguageFilters.build([("aa", language.trigrams("the"))])
    assert language.trigrams("(the)").tolist() == language.trigrams("the").tolist() == language.trigrams("1 the").tolist()
    assert [filters.predict(t)[0] for t in ("1a1", "(a)", "- I -", "x", "12", "")] == ["aa"] * 4 + ["und"] * 2


def test_many_languages_share_one_table():
    members = [(f"l{i}", language.trigrams(f"{chr(0x4E00 + i)}{chr(0x5E00 + i)}{chr(0x6E00 + i)}")) for i in range(150)]
    filters = language.LanguageFilters.build(members)
    assert [filters.predict(f"{chr(0x4E00 + i)}{chr(0x5E00 + i)}{chr(0x6E00 + i)}")[0] for i in range(150)] == [n for n, _ in members]


def test_license_phrases_and_changed_notices(spark):
    rows = [
        (1, "x Under the MIT License, under-the-mit license. CC BY-NC 4"),
        (2, "This work is licensed under the new GNU General Public License, version 3."),
        (3, "under the mit licence; apache license, version 3"),
        (4, None), (5, ""), (None, "cc by nc"), (6, "cc by nc"), (6, "cc by nc"), (7, "cc by é nc"),
    ]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).drop("score").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [
            (1, 13, 3, 1, 9, "cc-by-nc,mit", "cc-by-nc,mit"), (2, 13, 0, None, None, "", "gpl-3"), (3, 8, 0, None, None, "", ""),
            (4, 0, 0, None, None, "", ""), (5, 0, 0, None, None, "", ""), (None, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc"),
            *[(6, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc")] * 2, (7, 4, 0, None, None, "", ""),
        ],
        key=str,
    )


def test_every_license_is_found_in_edited_notices(spark):
    texts = list(licenses.NOTICES.items())
    rows = [(i, f"some words before {t} and others after") for i, (t, _) in enumerate(texts)]
    for i, (t, _) in enumerate(texts):
        words = t.split(" ")
        if len(words) > 4:
            words.insert(2 * len(words) // 3, "hereby")
        rows.append((100 + i, "Header\n" + " ".join(words).upper()))
    rows.append((200, "The MIT License, the GNU General Public License and Creative Commons are popular; the Apache License is free software's other choice."))
    backwards = " ".join(reversed(texts[0][0].split(" ")))
    rows.append((201, backwards))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    notices = licenses.license_spans(docs).where("not exact").collect()
    assert {r.row_id: r.label for r in notices} == {i + more: label for i, (_, label) in enumerate(texts) for more in (0, 100)}
    ends = {r.row_id: (r.first_word, r.last_word) for r in notices if r.row_id < 100}
    count = lambda t: len(re.findall("[0-9a-z]+", t.lower()))
    assert ends == {i: (3, 2 + count(t)) for i, (t, _) in enumerate(texts)} and len(notices) == 2 * len(texts)


@pytest.mark.parametrize(("block", "query_block"), [(8192, 512), (40, 7)])
def test_top_k_equals_brute_force(spark, block, query_block):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.2, (500, 8)).round(1)
    vectors[rng.random(500) < 0.3] = vectors[0]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3, vectors[3].tolist()), (600, None), (601, [None] * 8), (602, [float("nan")] * 8), (603, [])]
    rows += [(1000 + i, [float(i), 1.0]) for i in range(5)]
    table = nearest.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = nearest.top_k(table, table.where("vec_id % 20 = 0"), 7, block, query_block).collect()
    whole = np.floor(vectors * 64)
    want = [
        (q, r + 1, int(i), int(whole[q] @ whole[i]))
        for q in range(0, 500, 20)
        for r, i in enumerate([i for i in np.lexsort((np.arange(500), -(whole @ whole[q]))) if i != q][:7])
    ]
    want += [(1000, r + 1, 1000 + i, 64 * 64) for r, i in enumerate(range(1, 5))]
    assert sorted(map(tuple, got)) == want


def test_empty_tables_give_empty_results(spark, nothing):
    path = bpe.default_vocabulary()
    vectors = nearest.whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    for df in [
        quality.evaluate_rules(nothing), lines.delete_repeated_lines(nothing), simhash.near_duplicates(nothing),
        passages.delete_repeated_passages(nothing), packing.pack_documents(nothing, path), sharding.shard_documents(nothing),
        bpe.encode_documents(nothing, path), language.identify_languages(nothing, language.learn_languages(nothing)),
        licenses.scan_licenses(nothing), nearest.top_k(vectors, vectors),
    ]:
        assert df.count() == 0


def test_digests_of_decoded_text(corpus):
    encoder = bpe.encoder(bpe.default_vocabulary())
    row = bpe.encode_documents(corpus.where(F.col("text") == "one"), bpe.default_vocabulary()).first()
    assert np.frombuffer(row.ids, "<u4").tolist() == encoder.library.encode("one", add_special_tokens=False).ids
    assert hashlib.sha256(row.decoded.encode()).digest() == hashlib.sha256(b"one</w>").digest()
