"""Which tokens of one tokenizer stand for the same text as which tokens of another.

A token covers a run of bytes, so the tokens of a text are the rows of a sparse matrix with a column
for each byte. With A and B as such matrices of two tokenizers, A·Bᵀ holds how many bytes two tokens
share. The text is also cut wherever tokens of both end; a second pair of matrices says which of
these groups a token lies in, and their product links all tokens that share a group.

Both tokenizers always cut where white space follows other text. The matrices are therefore built for
distinct stretches between such places, and a document's figures are put together from its stretches.
"""

from __future__ import annotations

import hashlib
import os
from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.words import buffers, hash_runs, pieces
from cadenza.session import materialize, ship_library

BYTE_TOKENIZER = "byte_bpe_50k.tiktoken"
PIECE_TOKENIZER = "piece_bpe_32k.model"
# What the byte-level vocabulary never joins: contractions, words, numbers, signs and white space.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BREAKS = np.isin(np.arange(256), list(b" \t\n"))
# White space outside ASCII, as UTF-8.
WIDE_SPACES = [int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]

# Stretches, and bytes of them, that a task remembers at a time.
REMEMBERED, REMEMBERED_BYTES = 300_000, 8_000_000

# Link counts that every task holds (17 bytes each). Links outside them are looked up by a join.
COMMON = 500_000


@dataclass
class Csr:
    """A sparse matrix by rows: row i has ``values`` in ``columns`` from starts[i] to starts[i + 1]."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def incidence(owners: np.ndarray, height: int) -> Csr:
    """Matrix with a 1 in row owners[c] for each column c; owners rise."""
    return Csr(np.searchsorted(owners, np.arange(height + 1)), np.arange(len(owners)), np.ones(len(owners), np.int64), len(owners))


def transposed_incidence(owners: np.ndarray, height: int) -> Csr:
    """The transpose of ``incidence``: row c has a 1 in column owners[c]."""
    return Csr(np.arange(len(owners) + 1), owners, np.ones(len(owners), np.int64), height)


def row_counts(a: Csr, b: Csr) -> np.ndarray:
    """How many products each row of a·b sums up, found without forming them."""
    sizes = np.concatenate([[0], np.cumsum(np.diff(b.starts)[a.columns])])
    return sizes[a.starts[1:]] - sizes[a.starts[:-1]]


def product(a: Csr, b: Csr) -> Csr:
    """a·b by Gustavson's rule: row i is the sum of those rows of b that row i of a names."""
    sizes = np.diff(b.starts)[a.columns]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    entry = np.arange(total) + np.repeat(b.starts[a.columns] - (ends - sizes), sizes)
    cell = np.repeat(a.rows(), sizes) * b.width + b.columns[entry]
    value = np.repeat(a.values, sizes) * b.values[entry]
    if (cell[1:] < cell[:-1]).any():
        order = np.argsort(cell, kind="stable")
        cell, value = cell[order], value[order]
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    cell = cell[first]
    starts = np.searchsorted(cell, np.arange(len(a.starts)) * b.width)
    return Csr(starts, cell % max(b.width, 1), np.add.reduceat(value, first) if total else value, b.width)


@dataclass
class Aligned:
    """Links and groups of two token sequences over the same bytes."""

    links: Csr  # shared bytes of A's tokens (rows) and B's (columns)
    group_a: np.ndarray  # group of each token
    group_b: np.ndarray
    groups: int

    def group_links(self) -> Csr:
        """Tokens that lie in one group; the square of a group's size in entries."""
        return product(*self._memberships())

    def group_link_counts(self) -> np.ndarray:
        """The number of group links of each token of A."""
        return row_counts(*self._memberships())

    def _memberships(self) -> tuple[Csr, Csr]:
        return transposed_incidence(self.group_a, self.groups), incidence(self.group_b, self.groups)


def align(size_a: np.ndarray, size_b: np.ndarray) -> Aligned:
    """Align tokens by their sizes in bytes, which have the same sum."""
    end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
    links = product(
        incidence(np.repeat(np.arange(len(size_a)), size_a), len(size_a)),
        transposed_incidence(np.repeat(np.arange(len(size_b)), size_b), len(size_b)),
    )
    common = np.intersect1d(end_a, end_b, assume_unique=True)
    return Aligned(links, np.searchsorted(common, end_a), np.searchsorted(common, end_b), len(common))


class Tokenizers:
    """The two tokenizers, and the bytes of every token."""

    def __init__(self, folder: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(os.path.join(folder, BYTE_TOKENIZER), "rb") as file:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.a = Encoding("byte-level", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_TOKENIZER))
        self.bytes_a = [token for token, _ in sorted(ranks.items(), key=itemgetter(1))]
        pieces_b = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces_b)]
        # Each id as it is written before another token of its group and at the end of its side.
        self.written = [f"{i}{end}" for size, last in ((len(self.bytes_a), "|"), (len(self.bytes_b), ";")) for i in range(size) for end in (",", last)]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, table))) for table in (self.bytes_a, self.bytes_b))
        self.space = self.b.piece_to_id("▁")
        self.line = len(self.b.encode("\n"))

    def encode(self, stretches: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both tokenizers. B puts a space before what it encodes. That is a stretch's own, or it
        is kept apart by a line break, which no token shares with other text, and taken off again."""
        ids_b = self.b.encode([s[1:] if s[0] == " " else "\n" + s for s in stretches], num_threads=1)
        for i, s in enumerate(stretches):
            if s[0] != " ":
                ids_b[i] = ids_b[i][self.line :]
            elif s == " ":
                ids_b[i] = [self.space]
        return [self.a.encode_ordinary(s) for s in stretches], ids_b


@lru_cache(maxsize=1)
def _tokenizers(folder: str) -> Tokenizers:
    return Tokenizers(folder)


def find_stretches(data: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Where stretches begin: at texts, and at a space, tab or line feed that follows no white space.

    Neither tokenizer has tokens across such a place."""
    begins = BREAKS[data]
    begins[1:] &= data[:-1] > 0x20
    at = np.flatnonzero(begins)
    at = at[data[at - 1] >= 0x80]
    last = sum(data[np.maximum(at - i, 0)].astype(np.int64) << 8 * (i - 1) for i in (1, 2, 3))
    begins[at[np.isin(last, WIDE_SPACES) | np.isin(last & 0xFFFF, WIDE_SPACES)]] = False
    begins[limits[:-1][np.diff(limits) > 0]] = True
    return np.flatnonzero(begins)


def _sums(values: np.ndarray) -> np.ndarray:
    """Sums of all values before each place."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


class Stretches:
    """Remembered stretches with their tokens, links and groups."""

    COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]

    def __init__(self, folder: str):
        self.tokenizers = _tokenizers(folder)
        self.known, self.place = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.bytes = 0
        self.valid = np.empty(0, bool)
        self.figures = np.empty((0, len(self.COLUMNS)), np.int64)
        self.starts, self.links = np.zeros(1, np.int64), np.empty(0, np.int64)
        self.groups: list[str] = []  # each stretch's groups, written out

    def full(self) -> bool:
        return len(self.known) > REMEMBERED or self.bytes > REMEMBERED_BYTES

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretches of all texts, one after another, where each text's begin, and which texts have
        tokens: those that aren't empty and whose bytes both tokenizers give back."""
        data, limits = buffers(texts)
        starts = find_stretches(data, limits)
        hashes, first, each = np.unique(hash_runs(np.where(data == 0, np.uint8(255), data), starts), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        new = self.known[at] != hashes if len(self.known) else np.ones(len(hashes), bool)
        if new.any():
            ends = np.append(starts, len(data))[first[new] + 1]
            raw = data.tobytes()
            self._learn(hashes[new], [raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends.tolist())])
            at = np.searchsorted(self.known, hashes)
        found, rows = self.place[at][each] if len(hashes) else at, np.searchsorted(starts, limits)
        bad = _sums(~self.valid[found])
        return found, rows, (np.diff(rows) > 0) & (bad[rows[1:]] == bad[rows[:-1]])

    def _learn(self, hashes: np.ndarray, new: list[bytes]) -> None:
        t = self.tokenizers
        ids_a, ids_b = t.encode([s.decode() for s in new])
        valid = np.ones(len(new), bool)
        for i, (s, a, b) in enumerate(zip(new, ids_a, ids_b)):
            if b"".join([t.bytes_a[x] for x in a]) != s or b"".join([t.bytes_b[x] for x in b]) != s:
                valid[i], ids_a[i], ids_b[i] = False, [], []
        at_a, at_b = (_sums(np.fromiter(map(len, ids), np.int64, len(ids))) for ids in (ids_a, ids_b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, at[-1]) for ids, at in ((ids_a, at_a), (ids_b, at_b)))
        aligned = align(t.sizes_a[a], t.sizes_b[b])

        # A group's tokens of A come first, then those of B; groups never cross stretches.
        last = np.concatenate([np.diff(g, append=-1) != 0 for g in (aligned.group_a, aligned.group_b)])
        order = np.argsort(np.concatenate([2 * aligned.group_a, 2 * aligned.group_b + 1]), kind="stable")
        words = [t.written[i] for i in (2 * np.concatenate([a, b + len(t.bytes_a)]) + last)[order].tolist()]
        ends = (at_a + at_b).tolist()
        self.groups += ["".join(words[p:q]) for p, q in zip(ends, ends[1:])]

        links = aligned.links
        at_links, at_groups = links.starts[at_a], np.append(aligned.group_a, aligned.groups)[at_a]
        shared = _sums(aligned.group_link_counts())[at_a]
        self.figures = np.concatenate([self.figures, np.stack([np.diff(x) for x in (at_a, at_b, at_groups, at_links, shared)], 1)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + at_links[1:]])
        self.links = np.concatenate([self.links, a[links.rows()] << 32 | b[links.columns]])
        self.valid = np.concatenate([self.valid, valid])
        self.bytes += sum(map(len, new))
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known, self.place = known[order], np.concatenate([self.place, len(self.place) + np.arange(len(new))])[order]


def _spaced() -> Column:
    """The text as both tokenizers see it, after a space; nothing for an empty one."""
    text = F.col("text").cast("string")
    return F.when(text != "", F.concat(F.lit(" "), text)).otherwise("").alias("text")


def _link_counts(docs: DataFrame, folder: str) -> DataFrame:
    """(pair, n): how often each pair of ids is linked. A pair is A's id times 2³², plus B's id."""

    def counted(stretches: Stretches, times: np.ndarray) -> pa.RecordBatch:
        n = np.repeat(times, np.diff(stretches.starts))
        pairs, each = np.unique(stretches.links, return_inverse=True)
        sums = np.bincount(each, n, len(pairs)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[sums > 0]), pa.array(sums[sums > 0])], ["pair", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretches, times = Stretches(folder), np.zeros(0, np.int64)
        for batch in batches:
            for p, q in pieces(batch.column(0)):
                if stretches.full():
                    yield counted(stretches, times)
                    stretches, times = Stretches(folder), np.zeros(0, np.int64)
                found, rows, valid = stretches.find(batch.column(0).slice(p, q - p))
                seen = found[np.repeat(valid, np.diff(rows))]
                times = np.bincount(seen, minlength=len(stretches.known)) + np.pad(times, (0, len(stretches.known) - len(times)))
        yield counted(stretches, times)

    return docs.select(_spaced()).mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _common_links(counts: DataFrame) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The least count from which on no more than COMMON pairs are left, and these pairs in rising
    order with their count and 1 where it is the highest of their B id.

    A pair outside them has fewer links than each of so many others, so none is a hot key."""
    sizes = dict(counts.groupBy(F.floor(F.log2("n")).cast("int")).count().collect())
    power, total = max(sizes, default=0) + 1, 0
    while power and total + sizes.get(power - 1, 0) <= COMMON:
        power -= 1
        total += sizes.get(power, 0)
    table = counts.where(F.col("n") >= 1 << power).toArrow()
    order = np.argsort(table.column("pair").to_numpy())
    # The first entry stands for no pair at all.
    return 1 << power, *(np.concatenate([[none], table.column(c).to_numpy()[order]]) for c, none in (("pair", -1), ("n", 0), ("best", 0)))


def token_alignment(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """For every row of ``docs`` how its text's tokens by two tokenizers match.

    Returns doc_id; n_a and n_b, the number of tokens; n_groups, the groups between places where
    tokens of both end; n_links, the pairs of tokens that share bytes; n_group_links, those that share
    a group; n_best, the links whose pair of ids is linked more often in all texts than any other of
    its B id; count_sum, the links' summed counts in all texts; and groups_sha256, a digest of the
    groups' ids. Null and empty texts, and those that a tokenizer doesn't give back byte for byte, have no tokens:
    zeros, and an empty digest. Repeated rows count and are returned as often as they occur. Other columns aren't
    read; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    ship_library(spark)
    counts = materialize(_link_counts(docs, tokenizer_dir), "link-counts")
    # One row for each entry of B's vocabulary.
    highest = counts.groupBy(F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")).agg(F.max("n").alias("highest"))
    counts = counts.join(F.broadcast(highest), F.col("pair").bitwiseAND(0xFFFFFFFF) == F.col("b")).select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))
    counts = materialize(counts, "link-counts")
    least, *known = _common_links(counts)
    common = spark.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = common.value
        none = np.empty((0, len(Stretches.COLUMNS) + 3), np.int64)
        stretches, figures, rare = Stretches(tokenizer_dir), none, np.empty(0, bool)
        for batch in batches:
            for p, q in pieces(batch.column("text")):
                part = batch.slice(p, q - p)
                if stretches.full():
                    stretches, figures, rare = Stretches(tokenizer_dir), none, np.empty(0, bool)
                found, rows, valid = stretches.find(part.column("text"))
                if len(figures) < len(stretches.known):
                    at = np.searchsorted(pairs, stretches.links, "right") - 1
                    rare = pairs[at] != stretches.links
                    sums = (_sums(x) for x in (np.where(rare, 0, best[at]), np.where(rare, 0, n[at]), rare))
                    figures = np.column_stack([stretches.figures, *(np.diff(x[stretches.starts]) for x in sums)])
                totals = np.concatenate([np.zeros((1, figures.shape[1]), np.int64), np.cumsum(figures[found], 0)])
                totals = (totals[rows[1:]] - totals[rows[:-1]]) * valid[:, None]
                digests = [
                    hashlib.sha256("".join([stretches.groups[i] for i in found[r:s].tolist()])[:-1].encode()).hexdigest() if ok else ""
                    for r, s, ok in zip(rows.tolist(), rows[1:].tolist(), valid.tolist())
                ]
                mine = found[np.repeat(valid, np.diff(rows)) & (figures[found, -1] > 0)]
                sizes = np.diff(stretches.starts)[mine]
                at = np.arange(sizes.sum()) + np.repeat(stretches.starts[mine] - _sums(sizes)[:-1], sizes)
                others = pa.ListArray.from_arrays(pa.array(_sums(totals[:, -1]), pa.int32()), pa.array(stretches.links[at[rare[at]]]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c) for c in totals[:, :-1].T), pa.array(digests), others],
                    [*names, "groups_sha256", "rare"],
                )

    names = ["doc_id", *Stretches.COLUMNS, "n_best", "count_sum"]
    schema = ", ".join(f"{c} long" for c in names) + ", groups_sha256 string, rare array<long>"
    rows = docs.select(F.col("doc_id").cast("long"), _spaced()).mapInArrow(run, schema)
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "aligned-documents")
    rare = rows.select("row", F.explode("rare").alias("pair")).join(counts.where(F.col("n") < least), "pair")
    rare = rare.groupBy("row").agg(F.sum("best").alias("more_best"), F.sum("n").alias("more"))
    added = {"n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0))}
    return rows.join(rare, "row", "left").withColumns(added).select(*names, "groups_sha256")


def document_alignment(spark, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in all documents of a folder."""
    return token_alignment(spark.read.parquet(f"{folder}/documents.parquet"), os.environ["TOKENIZER_DIR"])
