"""Byte-pair encoding by speculation: a greedy longest match proposes the tokens of a word,
and one check of every adjacent pair tells whether real merging would give the same.

A token sequence is what merging yields exactly if each adjacent pair, taken as a word of its
own, merges to that pair again. Pairs recur far more often than words, so a verdict per pair
is kept and tested for all new words at once; only words with a failing pair are merged."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import Split

from chargewise.llm.common import documents, slices

#: Code points whose splitting and lower-casing the pattern below covers: no combining
#: marks, so that normalization changes nothing. The library splits texts with others.
_PLAIN = [*range(0x180), *range(0x2010, 0x2028), *range(0x2030, 0x203B)]
#: Most words and pairs that a Python worker remembers.
_REMEMBERED = 500_000


def _class(kind: str) -> str:
    return "".join(re.escape(chr(c)) for c in _PLAIN if unicodedata.category(chr(c))[0] == kind)


_WORD = re.compile(
    f"[{_class('L')}]+|'(?:s|t|re|ve|m|ll|d)|[{_class('N')}]|[^\\t-\\r \x85\xa0{_class('L')}{_class('N')}]+"
)
_OTHER = re.compile("[^\\x00-\u017f\u2010-\u2027\u2030-\u203a]")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary: itself if printable."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes as the tokenizers library does with a file of its BPE kind with word ends,
    without special tokens around a text, truncation and padding."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.library = Tokenizer.from_file(path)
        self.library.no_padding()
        self.library.no_truncation()
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.whole = BPE(self.ids, merges, end_of_word_suffix=self.end)
        self.inner = BPE(self.ids, merges)
        size = self.library.get_vocab_size(with_added_tokens=True)
        self.strings = [self.library.id_to_token(i) for i in range(size)]
        self.letters = byte_letters()
        self.bytes = {ord(letter): b for b, letter in self.letters.items()}
        self.added = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        self.cut = re.compile(f"({'|'.join(map(re.escape, self.added)) or '(?!)'})")
        self.merging = Tokenizer(self.whole)
        self.merging.pre_tokenizer = Split("\n", "removed")
        self.search = ahocorasick.Automaton()
        for token, i in self._reachable():
            self.search.add_word(token[: -len(self.end)] + "\n" if token.endswith(self.end) else token, i)
        self.search.make_automaton()
        self.pairs: dict[int, bool] = {}
        self._forget()

    def _reachable(self) -> Iterator[tuple[str, int]]:
        """The tokens that merging their own letters gives; a vocabulary may hold others."""
        inside = Tokenizer(self.inner)
        inside.pre_tokenizer = Split("\n", "removed")
        for model, ending in ((self.merging, True), (inside, False)):
            tokens = [t for t in self.ids if t.endswith(self.end) == ending and t != self.end]
            found = model.encode("\n".join(t.removesuffix(self.end) for t in tokens), add_special_tokens=False)
            whole = np.bincount(found.word_ids, minlength=len(tokens)) == 1
            yield from ((t, self.ids[t]) for t, ok in zip(tokens, whole.tolist()) if ok)

    def _forget(self) -> None:
        """Start with the added tokens as the only words; no text splits into a word like them.
        Word number i has the tokens ``flat[start[i]:start[i + 1]]``."""
        self.words: dict[str, int] = {t: i for i, t in enumerate(self.added)}
        self.start = np.arange(len(self.added) + 1, dtype=np.int64)
        self.flat = np.array(list(self.added.values()), np.uint32)

    def _holds(self, pair: int) -> bool:
        """Whether two tokens side by side merge to themselves."""
        known = self.pairs.get(pair)
        if known is None:
            a, b = divmod(pair, 1 << 32)
            text = self.strings[a] + self.strings[b]
            model, text = (self.whole, text[: -len(self.end)]) if text.endswith(self.end) else (self.inner, text)
            known = self.pairs[pair] = [t.id for t in model.tokenize(text)] == [a, b]
        return known

    def _learn(self, words: list[str]) -> None:
        """Encode words not seen before."""
        if len(self.pairs) > _REMEMBERED:
            self.pairs.clear()
        spelled = [
            w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.letters) for w in words
        ]
        line = "\n".join(spelled) + "\n"
        ends, flat = (np.array(x, np.int64) for x in zip(*self.search.iter_long(line)))
        closing = np.cumsum(np.fromiter(map(len, spelled), np.int64, len(words)) + 1) - 1
        owner = np.searchsorted(closing, ends)
        at = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, place = np.unique((flat[at] << 32) | flat[at + 1], return_inverse=True)
        holds = np.fromiter(map(self._holds, pairs.tolist()), bool, len(pairs))
        unended = np.flatnonzero(~np.isin(closing, ends))  # the match took the last letter without the word's end
        wrong = np.union1d(owner[at[~holds[place]]], unended)
        if len(wrong):
            merged = self.merging.encode("\n".join([spelled[i] for i in wrong.tolist()]), add_special_tokens=False)
            right = ~np.isin(owner, wrong)
            flat = np.r_[flat[right], merged.ids]
            owner = np.r_[owner[right], wrong[np.array(merged.word_ids, np.int64)]]
            order = np.argsort(owner, kind="stable")
            flat, owner = flat[order], owner[order]
        known = len(self.words)
        self.words.update(zip(words, range(known, known + len(words))))
        self.start = np.r_[self.start, self.start[-1] + np.cumsum(np.bincount(owner, minlength=len(words)))]
        self.flat = np.r_[self.flat, flat.astype(np.uint32)]

    def _split(self, text: str) -> list[str]:
        """The normalized words of a text, and the added tokens in it."""
        if "<|" not in text and _OTHER.search(text) is None:
            return _WORD.findall(text.lower())
        words = []
        for part in self.cut.split(text):
            if part in self.added:
                words.append(part)
            elif part:
                spelled = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))
                words += [w.translate(self.bytes).encode("latin-1").decode() for w, _ in spelled]
        return words

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; none for a null or empty one."""
        split = [self._split(t) if t else [] for t in texts]
        words = list(chain.from_iterable(split))
        if len(self.words) > _REMEMBERED:
            self._forget()
        numbers = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(numbers < 0).tolist()
        if missing:
            self._learn(list(dict.fromkeys([words[i] for i in missing])))
            numbers[missing] = [self.words[words[i]] for i in missing]
        first, sizes = self.start[numbers], self.start[numbers + 1] - self.start[numbers]
        ends = np.r_[0, np.cumsum(sizes)]
        ids = self.flat[np.arange(ends[-1]) + np.repeat(first - ends[:-1], sizes)].astype("<u4")
        cuts = ends[np.r_[0, np.cumsum([len(w) for w in split])].astype(np.int64)].tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids: their strings with a space between, special tokens kept."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


def default_vocabulary() -> str:
    """The vocabulary file with word ends in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, made once per Python worker."""
    return WordEncoder(path)


def vocabulary(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to all executors; gives the name to open it by there."""
    name = path.rsplit("/", 1)[-1]
    if name not in spark.sparkContext.listFiles and not any(f.endswith("/" + name) for f in spark.sparkContext.listFiles):
        spark.sparkContext.addFile(path)
    return name


def shipped(name: str) -> WordEncoder:
    """The encoder of a file sent by ``vocabulary``, inside a task."""
    return encoder(SparkFiles.get(name))


def _encoded(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    bpe = shipped(name)
    for batch in slices(batches, "text"):
        found = bpe.encode(batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([len(x) for x in found], pa.int64()),
                pa.array([x.tobytes() for x in found], pa.binary()),
                pa.array([bpe.decode(x) for x in found], pa.string()),
            ],
            ["doc_id", "n_tokens", "ids", "decoded"],
        )


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``, the text that the ids give, for every row. A null text is an empty one;
    null ids and repeated rows pass through, other columns play no part."""
    name = vocabulary(docs.sparkSession, vocabulary_path)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        lambda batches: _encoded(batches, name), "doc_id long, n_tokens long, ids binary, decoded string"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document and digests of its ids and of the decoded text."""
    return encode_documents(documents(spark, data_dir), default_vocabulary()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
