"""Pack token sequences of fixed capacity from documents, by harmonic classes.

Class k holds pieces of more than capacity/(k+1) and at most capacity/k tokens, so a sequence of
class k takes exactly k pieces, whichever they are. Workers therefore fill sequences without knowing
each other's pieces. Only the few pieces that are left at a worker's end are put together afterwards.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.words import find_words, pieces
from cadenza.session import materialize, ship_library

CAPACITY = 2048
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"

# A piece is cut to fill its class exactly, unless its class is above CUT_ABOVE or would leave no
# more than this share of a sequence empty.
CUT_ABOVE = 16
EMPTY_SHARE = 0.02

# White space as the vocabulary knows it in ASCII. Other control characters are signs.
SPACE = np.arange(256, dtype=np.uint8)
SPACE[65:91] += 32
SPACE[9:14] = SPACE[32] = 0

# In ASCII, letters, digits and signs never share a token of this vocabulary. The apostrophe may
# join any of them, and white space belongs to none.
KINDS = np.zeros(256, np.uint8)
KINDS[33:127] = 3
KINDS[48:58] = 2
KINDS[65:91] = KINDS[97:123] = 1
KINDS[ord("'")] = 0

_REMEMBERED = 1_000_000

# Sequences put together from several workers' pieces are numbered from here on.
SHARED_SEQUENCES = 1 << 62


class WordTokenizer:
    """Token ids of texts for a vocabulary whose tokens never cross white space or, in ASCII, the
    border of letters, digits and signs.

    Each distinct word goes through the tokenizer once; texts are then put together from the
    remembered ids, which equals encoding them whole. Texts that hold a special token's string or
    a null character are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = ["\0", *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        self._forget()

    def _forget(self) -> None:
        self.known, self.at = np.empty(0, np.uint64), np.empty((0, 2), np.int64)
        self.ids = np.empty(0, np.uint32)

    def _learn(self, words, hashes: np.ndarray, first: np.ndarray) -> None:
        if len(self.known) > _REMEMBERED:
            self._forget()
            hashes, first = np.unique(words.hashes, return_index=True)
        texts = [words.text(i).decode("utf-8", "replace") for i in first]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        at = np.stack([len(self.ids) + np.cumsum(counts) - counts, counts], 1)
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in ids for i in x), np.uint32, counts.sum())])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known, self.at = known[order], np.concatenate([self.at, at])[order]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text's ids begin."""
        words = find_words(column, SPACE, KINDS)
        unique, first, each = np.unique(words.hashes, return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(self.known, unique), max(len(self.known) - 1, 0))
        new = self.known[place] != unique if len(self.known) else np.ones(len(unique), bool)
        if new.any():
            self._learn(words, unique[new], first[new])
        start, count = self.at[np.searchsorted(self.known, unique)].T
        start, count = start[each], count[each]
        ends = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(start - ends[:-1], count)]
        rows = ends[words.rows]
        whole = np.zeros(len(column), bool)
        for content in self.special:
            whole |= pc.match_substring(column, content).fill_null(False).to_numpy(zero_copy_only=False)
        if whole.any():
            parts = np.split(ids, rows[1:-1])
            for i in np.flatnonzero(whole):
                parts[i] = np.array(self.tokenizer.encode(column[int(i)].as_py(), add_special_tokens=False).ids, np.uint32)
            ids, rows = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return ids, rows


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def cut_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces that a document is cut into: whole sequences, then pieces that fill
    their class exactly, until what is left belongs to a class of short pieces."""
    out = [capacity] * (tokens // capacity)
    left = tokens % capacity
    while left:
        k = capacity // left
        size = left if k >= CUT_ABOVE or k * left >= (1 - EMPTY_SHARE) * capacity else capacity // (k + 1)
        out.append(size)
        left -= size
    return out


def class_size(length: int, capacity: int = CAPACITY) -> int:
    """How many pieces a sequence takes that holds pieces of this length. Above ``CUT_ABOVE`` the
    classes are thinned out to four for each doubling, so that few are left half filled."""
    k = capacity // length
    if k <= CUT_ABOVE:
        return k
    step = 1 << (k.bit_length() - 3)
    return k // step * step


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize each text whole, end it with id 1, cut it into pieces of at most ``capacity`` and
    fill sequences with the pieces of each task.

    Returns doc_id, start, length, doc_tokens, pack_class (pieces to a sequence), ids (the piece's
    token ids as little-endian unsigned 32-bit integers), sequence_id and offset. The last two are
    null for the pieces left at a task's end, less than one sequence of each class. A null text
    counts as empty and has the end id alone. Rows that repeat a doc_id are packed each.

    A task holds back the pieces of unfilled sequences, at most one sequence for each class.
    """
    ship_library(docs.sparkSession)
    path = os.path.join(tokenizer_dir, TOKENIZER_FILE)
    whole = [(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")]
    schema = pa.schema([*whole, ("pack_class", pa.int32()), ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sizes, unfilled = _tokenizer(path), {}, defaultdict(list)
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, last in pieces(batch.column("text")):
                part = batch.slice(first, last - first)
                ids, rows = encoder.encode(part.column("text"))
                ids, out = ids.astype("<u4").tobytes(), []
                for doc, a, b in zip(part.column("doc_id").to_pylist(), rows[:-1].tolist(), rows[1:].tolist(), strict=True):
                    n, at = b - a + 1, 0
                    text = ids[4 * a : 4 * b] + END_OF_DOCUMENT.to_bytes(4, "little")
                    if n not in sizes:
                        sizes[n] = [(size, class_size(size, capacity)) for size in cut_lengths(n, capacity)]
                    for size, k in sizes[n]:
                        unfilled[k].append((doc, at, size, n, k, text[4 * at : 4 * (at + size)]))
                        at += size
                        if len(unfilled[k]) == k:
                            offset = 0
                            for piece in unfilled.pop(k):
                                out.append((*piece, sequence, offset))
                                offset += piece[2]
                            sequence += 1
                if out:
                    yield table(out)
        left = [(*piece, None, None) for rows in unfilled.values() for piece in rows]
        if left:
            yield table(left)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, pack_class int, ids binary, sequence_id long, offset long"
    )


def assign_sequences(pieces_df: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give a sequence_id and offset to the pieces that tasks have left over; keeps other columns.

    Filled sequences stay as they are, so their tokens aren't shuffled. The rest is counted per
    task and class. A running total over those counts tells where each task's pieces begin, and
    each piece's number then fixes its sequence. What is left of each class at the end, less than
    one sequence's pieces, fills a few last sequences largest first; its number is bounded by the
    classes, whatever the input's size.
    """
    stored = materialize(pieces_df.withColumn("_task", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()), "pieces", "zstd")
    cut = stored.where("sequence_id is null").drop("sequence_id", "offset")
    counts = cut.groupBy("pack_class", "_task").agg(F.count(F.lit(1)).alias("_n"))
    by_class = Window.partitionBy("pack_class")
    before = counts.select(
        "pack_class",
        "_task",
        F.coalesce(F.sum("_n").over(by_class.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_n").over(by_class).alias("_all"),
    )
    number = F.col("_before") + F.row_number().over(Window.partitionBy("pack_class", "_task").orderBy("_row")) - 1
    placed = cut.join(before, ["pack_class", "_task"]).withColumn("_number", number)
    k = F.col("pack_class")
    full = F.col("_number") < F.col("_all") - F.col("_all") % k
    sequence = F.lit(SHARED_SEQUENCES) + F.shiftleft(k.cast("long"), 44) + F.expr("_number div pack_class")
    run = Window.partitionBy("sequence_id").orderBy("_number").rowsBetween(Window.unboundedPreceding, -1)
    filled = placed.where(full).withColumn("sequence_id", sequence).withColumn("offset", F.coalesce(F.sum("length").over(run), F.lit(0)))

    def fill_rest(rest):
        """Each piece goes to the first sequence that has room."""
        rest = rest.sort_values(["length", "_row"], ascending=[False, True])
        used, at = [], []
        for size in rest["length"]:
            i = next((i for i, u in enumerate(used) if u + size <= capacity), len(used))
            if i == len(used):
                used.append(0)
            at.append((i, used[i]))
            used[i] += size
        return rest.assign(sequence_id=[SHARED_SEQUENCES + a for a, _ in at], offset=[b for _, b in at])[["_row", "sequence_id", "offset"]]

    rest = placed.where(~full)
    sizes = rest.select("_row", "length", F.lit(0).alias("_all_together"))
    last = sizes.groupBy("_all_together").applyInPandas(fill_rest, "_row long, sequence_id long, offset long")
    columns = pieces_df.columns
    return stored.where("sequence_id is not null").select(columns).unionByName(filled.select(columns)).unionByName(rest.join(last, "_row").select(columns))


def pack(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Training sequences of all documents, one row for each piece, with its token ids."""
    return assign_sequences(token_pieces(docs, tokenizer_dir, capacity), capacity)


def packed_documents(spark, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    cut = token_pieces(docs, os.environ["TOKENIZER_DIR"]).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return assign_sequences(cut).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
