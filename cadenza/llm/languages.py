"""Language of texts by unigram pieces, summed over all ways to segment a word.

Each language has a probability for every piece of a fixed public vocabulary. The probability of a
word is the sum, over all segmentations into pieces, of the product of their probabilities; a forward
pass computes it without listing them. A text's language is the one that makes its words likeliest.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.words import LETTERS, Words, find_words, mix, pieces
from cadenza.session import materialize, ship_library

VOCABULARY_FILE = "piece_bpe_32k.model"
UNDETERMINED = "und"

# Documents that the piece probabilities are learned from, at most (in expectation).
SAMPLE_DOCUMENTS = 20_000
ROUNDS = 3

_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_START = 1
_LONGEST = 16
_BLOCK = 60  # longer words are learned from in blocks of so many bytes
_REMEMBERED = 1_000_000


def vocabulary(path: str) -> list[bytes]:
    """Pieces of letters, in lower case as far as ASCII goes; a first byte 1 marks a word's begin."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    out = set()
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if not model.is_control(i) and not model.is_byte(i) and not model.is_unknown(i):
            raw = piece.removeprefix("▁").encode()
            folded = LETTERS[np.frombuffer(raw, np.uint8)].tobytes()
            if raw and 0 not in folded and len(folded) < _LONGEST:
                out.add(b"\1" * piece.startswith("▁") + folded)
    return sorted(out)


class Pieces:
    """Finds a vocabulary's pieces in words. Ids above the vocabulary stand for single bytes, so
    every word has a segmentation."""

    def __init__(self, vocabulary: list[bytes]):
        self.size = len(vocabulary) + 256
        hashes = np.empty(len(vocabulary), np.uint64)
        for n in {len(p) for p in vocabulary}:
            at = [i for i, p in enumerate(vocabulary) if len(p) == n]
            raw = np.frombuffer(b"".join(vocabulary[i] for i in at), np.uint8).reshape(-1, n)
            hashes[at] = mix(self._prefix(raw)[0][:, n] + np.uint64(n))
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    @staticmethod
    def _prefix(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = raw.shape[1]
        power = np.multiply.accumulate(np.array([1] + [_BASE] * n, np.uint64))
        inverse = np.multiply.accumulate(np.array([1] + [_INVERSE] * n, np.uint64))
        prefix = np.zeros((len(raw), n + 1), np.uint64)
        np.cumsum(raw * power[:n], axis=1, out=prefix[:, 1:])
        return prefix, inverse

    def arcs(self, raw: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(end, length, words, piece ids) of all pieces in zero-padded words, by rising end."""
        prefix, inverse = self._prefix(raw)
        for end in range(1, raw.shape[1] + 1):
            alive = np.flatnonzero(lengths >= end)
            for n in range(1, min(end, _LONGEST) + 1):
                hashes = mix((prefix[alive, end] - prefix[alive, end - n]) * inverse[end - n] + np.uint64(n))
                place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
                found = self.hashes[place] == hashes
                if n == 1:
                    ids = np.where(found, self.order[place], raw[alive, end - 1] + np.int64(self.size - 256))
                    yield end, n, alive, ids
                elif found.any():
                    yield end, n, alive[found], self.order[place[found]]


def log_probability(pieces: Pieces, p: np.ndarray, raw: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language; ``p`` has a row for each piece."""
    alpha = np.zeros((raw.shape[1] + 1, len(raw), p.shape[1]))
    scale = np.zeros((len(raw), p.shape[1]))
    alpha[0], last = 1, 0
    for end, n, words, ids in pieces.arcs(raw, lengths):
        if end % 8 == 1 and end > last + 1:  # keep what later ends build on within the range of floats
            window = alpha[max(0, end - _LONGEST) : end]
            top = np.where(lengths[:, None] >= end, window.max(0), 1)
            window /= top
            scale += np.log(top)
            last = end
        alpha[end, words] += alpha[end - n, words] * p[ids]
    return np.log(alpha[lengths, np.arange(len(raw))]) + scale


def expected_counts(pieces: Pieces, p: np.ndarray, raw: np.ndarray, lengths: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How often each piece is expected in words seen so many times, under one language's ``p``."""
    arcs = list(pieces.arcs(raw, lengths))
    alpha, beta = np.zeros((2, raw.shape[1] + 1, len(raw)))
    alpha[0], beta[lengths, np.arange(len(raw))] = 1, 1
    for end, n, words, ids in arcs:
        alpha[end, words] += alpha[end - n, words] * p[ids]
    total = alpha[lengths, np.arange(len(raw))]
    weight = times / np.where(total > 0, total, 1)
    out = np.zeros(pieces.size)
    for end, n, words, ids in reversed(arcs):
        through = p[ids] * beta[end, words]
        beta[end - n, words] += through
        out += np.bincount(ids, alpha[end - n, words] * through * weight[words], pieces.size)
    return out


def _padded(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words of similar length together: their places, bytes padded with zeros, and lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    size = np.maximum(4, 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64))
    for n in np.unique(size):
        at = np.flatnonzero(size == n)
        for part in np.array_split(at, -(-len(at) * int(n) // 400_000)):
            raw = b"".join((b"\1" + words[i]).ljust(n, b"\0") for i in part)
            yield part, np.frombuffer(raw, np.uint8).reshape(-1, n), lengths[part]


@dataclass
class LanguageModel:
    """Piece probabilities by language, with what is needed to apply them."""

    vocabulary: list[bytes]
    languages: list[str]
    p: np.ndarray  # pieces x languages

    def __post_init__(self):
        self.pieces, self.known = Pieces(self.vocabulary), np.empty(0, np.uint64)
        self.scores = np.empty((0, len(self.languages)))

    def __getstate__(self):
        return self.vocabulary, self.languages, self.p

    def __setstate__(self, state):
        self.vocabulary, self.languages, self.p = state
        self.__post_init__()

    def _word_scores(self, words: Words) -> np.ndarray:
        """Log-probabilities of all words; each distinct word is worked out once per task."""
        unique, first, each = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) > _REMEMBERED:
            self.known, self.scores = self.known[:0], self.scores[:0]
        place = np.minimum(np.searchsorted(self.known, unique), max(len(self.known) - 1, 0))
        new = self.known[place] != unique if len(self.known) else np.ones(len(unique), bool)
        if new.any():
            texts = [words.text(i) for i in first[new]]
            scores = np.empty((len(texts), len(self.languages)))
            for at, raw, lengths in _padded(texts):
                scores[at] = log_probability(self.pieces, self.p, raw, lengths)
            known = np.concatenate([self.known, unique[new]])
            order = np.argsort(known, kind="stable")
            self.known, self.scores = known[order], np.concatenate([self.scores, scores])[order]
        return self.scores[np.searchsorted(self.known, unique)][each]

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text."""
        words = find_words(column, LETTERS)
        counts = words.counts()
        sums = np.zeros((len(column), len(self.languages)))
        full = np.flatnonzero(counts)
        if len(full) and self.languages:
            sums[full] = np.add.reduceat(self._word_scores(words), words.rows[full])
        ascii_letters = np.concatenate([[0], np.cumsum((words.folded > 0) & (words.folded < 128))])[words.limits]
        lettered = np.diff(ascii_letters) > 0
        for i in np.flatnonzero(~lettered & (counts > 0)):
            lettered[i] = any(c.isalpha() for c in column[int(i)].as_py())
        if not self.languages:
            return [UNDETERMINED] * len(column), np.zeros(len(column))
        share = np.exp(sums - sums.max(1, keepdims=True))
        best, score = sums.argmax(1), 1 / share.sum(1)
        names = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)]
        return names, np.where(lettered, score, 0.0)


def learn(docs: DataFrame, tokenizer_dir: str, sample: int = SAMPLE_DOCUMENTS, rounds: int = ROUNDS) -> LanguageModel:
    """Fit piece probabilities to texts of known language by expectation maximization.

    ``docs`` has text and lang. A random sample of about ``sample`` documents is used. Tasks count
    its words and then the pieces expected in them; the driver sees sums by piece and language.
    """
    spark = docs.sparkSession
    ship_library(spark)
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    known = docs.groupBy("lang").count().collect()
    languages, pieces_of = sorted(r.lang for r in known), vocabulary(os.path.join(tokenizer_dir, VOCABULARY_FILE))
    p = np.ones((len(pieces_of) + 256, len(languages)))
    p[: len(pieces_of)] *= 100
    p /= p.sum(0)
    if not languages:
        return LanguageModel(pieces_of, [], p)
    share = min(1.0, sample / sum(r["count"] for r in known))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            for name in set(names):
                column = batch.column("text").filter(pa.array(names == name))
                for a, b in pieces(column):
                    words = find_words(column[a:b], LETTERS)
                    _, first, times = np.unique(words.hashes, return_index=True, return_counts=True)
                    texts = [words.text(i) for i in first]
                    parts = [(t[i : i + _BLOCK], n) for t, n in zip(texts, times.tolist(), strict=True) for i in range(0, len(t), _BLOCK)]
                    yield pa.RecordBatch.from_pydict({"lang": [name] * len(parts), "word": pa.array([w for w, _ in parts], pa.binary()), "n": [n for _, n in parts]})

    sampled = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30))) if share < 1 else docs
    counted = sampled.mapInArrow(count_words, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counted = materialize(counted, "language-words")
    for _ in range(rounds):
        model = (pieces_of, languages, p)

        def count_pieces(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            finder, out = Pieces(model[0]), np.zeros_like(model[2])
            for batch in batches:
                names = np.array(batch.column("lang").to_pylist(), object)
                words, times = batch.column("word").to_pylist(), batch.column("n").to_numpy()
                for j, name in enumerate(model[1]):
                    own = np.flatnonzero(names == name)
                    for at, raw, lengths in _padded([words[i] for i in own]) if len(own) else ():
                        out[:, j] += expected_counts(finder, model[2][:, j], raw, lengths, times[own[at]])
            i, j = np.nonzero(out)
            yield pa.RecordBatch.from_pydict({"piece": i, "lang": j, "n": out[i, j]})

        sums = counted.mapInArrow(count_pieces, "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas()
        p = np.full_like(p, 0.1)
        p[sums["piece"], sums["lang"]] += sums["n"]
        p /= p.sum(0)
    return LanguageModel(pieces_of, languages, p)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (0 to 1) to documents, from the text alone; other columns stay.

    The language is ``und``, with score 0, where the text is null or has no letter, and everywhere
    if the model has learned no language.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # vocabulary times languages, whatever the corpus
    docs = docs.drop("lang_pred", "score")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in pieces(batch.column("text")):
                part = batch.slice(a, b - a)
                langs, scores = shared.value.predict(part.column("text"))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=[*names, "lang_pred", "score"])

    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(run, schema)


def held_out(key: Column) -> Column:
    """One fifth of all documents, by a checksum of their key; a null key counts as held out."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of those whose language is known."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("held_out", held_out(F.col("doc_id")))
    model = learn(docs.where(~F.col("held_out")), os.environ["TOKENIZER_DIR"])
    return identify(docs.select("doc_id", "held_out", "text"), model).drop("text")
