"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in a few bits are linked.

Fingerprints that differ in at most r bits agree in ``agree`` of ``agree + r`` blocks of bits, whichever
bits differ. So fingerprints are sharded by the value of each such choice of blocks, and every
shard becomes a BK-tree: a node's children are keyed by their distance to it, and a search within r
only follows edges between d - r and d + r, where d is the distance to the node.

Texts made from one template can share a block value in any number. Such a group is dealt to several
trees. Links within the trees come first and usually join nearly all of the group; only fingerprints
outside its largest component are then sent to the group's other trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.components import components
from cadenza.operators.joins import join_counted
from cadenza.session import materialize, ship_library

SHINGLE = 4
RADIUS = 4
SEED = 42

# Fingerprints of one tree, and of one block value on average.
TREE = 2_000
GROUP = 1_000

PIECE_BYTES = 4_000_000
SEARCH_NODES = 2_000_000


def _words(text: bytes) -> Iterator[list[bytes]]:
    """Words of a text in lower case, a few MB at a time, so that memory doesn't grow with the text
    alone. Each part repeats the last words of the part before, which shingles need."""
    start, last = 0, []
    while start < len(text):
        end = start + PIECE_BYTES
        while end < len(text) and text[end] not in b" \t\n\v\f\r":
            end += 1
        words = last + text[start:end].lower().split()
        yield words
        start, last = end, words[-(SHINGLE - 1) :]


def simhash(text: bytes) -> int:
    """64 bits of a UTF-8 text: each is 1 if it is 1 in over half the hashes of its shingles.

    Shingles are runs of four words, repeats included. A text of fewer words is one shingle, and a
    text without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    ones, total, words = np.zeros(64, np.int64), 0, []
    for words in _words(text):
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = [0, *(ends[: -SHINGLE] + 1).tolist()] if len(words) > SHINGLE else [0]
        hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[SHINGLE - 1 :].tolist())]
        if hashes:
            bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
            ones += bits.sum(0, dtype=np.int64)
            total += len(hashes)
    if not total:
        return xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big")


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint long) of every document, from its whole text. A null text counts as empty."""
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((simhash(t.as_py() or b"") for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(run, "doc_id long, fingerprint long")


class Forest:
    """BK-trees over consecutive runs of distinct fingerprints, one tree for each run."""

    def __init__(self, prints: np.ndarray, tree: np.ndarray):
        """``tree`` numbers each fingerprint's tree from 0, in ascending order."""
        self.prints = prints
        self.roots = np.flatnonzero(np.diff(tree, prepend=-1))
        self.sizes = np.diff(self.roots, append=len(tree))
        edges, children = [], []
        item = np.setdiff1d(np.arange(len(tree)), self.roots, assume_unique=True)
        node = self.roots[tree[item]]
        while len(item):
            edge = node * 65 + np.bitwise_count(prints[item] ^ prints[node])
            taken, first, each = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(taken)
            children.append(item[first])
            left = np.ones(len(item), bool)
            left[first] = False
            item, node = item[left], item[first][each[left]]
        edges, children = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (edges, children))
        order = np.argsort(edges)
        self.edges, self.children = edges[order], children[order]

    def search(self, prints: np.ndarray, tree: np.ndarray, radius: int = RADIUS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, node) of all nodes within ``radius`` of a query in the query's tree, in parts."""
        first = 0
        ends = np.cumsum(self.sizes[tree])
        while first < len(prints):
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + SEARCH_NODES, "right")))
            query = np.arange(first, last)
            node = self.roots[tree[first:last]]
            while len(query):
                far = np.bitwise_count(prints[query] ^ self.prints[node]).astype(np.int64)
                near = far <= radius
                yield query[near], node[near]
                low = np.searchsorted(self.edges, node * 65 + np.maximum(far - radius, 0))
                high = np.searchsorted(self.edges, node * 65 + np.minimum(far + radius, 64), "right")
                count = high - low
                at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
                query, node = np.repeat(query, count), self.children[at]
            first = last


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the components of a[i] and b[i]; a label is the least index of its component."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != label[label]).any():
            label = label[label]


def _tree_links(placed: DataFrame, across: bool) -> DataFrame:
    """(a, b): each document of a tree that is linked within it, and the first of its component.

    ``placed`` holds (choice, value, part, query, fingerprint, doc_id). With ``across``, rows with
    ``query`` aren't part of the tree, and only they are searched for in it; else all rows are both.
    """
    key = ["choice", "value", "part"]

    def links(table: pa.Table) -> pa.RecordBatch:
        ids = np.stack([table.column(c).to_numpy() for c in key])
        tree = np.cumsum(np.concatenate([[0], (np.diff(ids) != 0).any(0)]))
        query = table.column("query").to_numpy()
        prints, docs = table.column("fingerprint").to_numpy().view(np.uint64), table.column("doc_id").to_numpy()
        nodes, wanted = (np.flatnonzero(~query), np.flatnonzero(query)) if across else (np.arange(len(tree)),) * 2
        both = np.intersect1d(tree[nodes], tree[wanted])
        nodes, wanted = nodes[np.isin(tree[nodes], both)], wanted[np.isin(tree[wanted], both)]
        label = np.arange(len(tree))
        if len(both):
            forest = Forest(prints[nodes], np.searchsorted(both, tree[nodes]))
            for a, b in forest.search(prints[wanted], np.searchsorted(both, tree[wanted])):
                label = _join(label, wanted[a], nodes[b])
        linked = label != np.arange(len(label))
        return pa.RecordBatch.from_arrays([pa.array(docs[linked]), pa.array(docs[label[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            ids = np.stack([batch.column(c).to_numpy() for c in key])
            breaks = np.flatnonzero((np.diff(ids) != 0).any(0)) + 1
            last = [kept[-1].column(c)[len(kept[-1]) - 1].as_py() for c in key] if kept else None
            if last is not None and last != ids[:, 0].tolist():
                yield links(pa.Table.from_batches(kept))
                kept = []
            if len(breaks):
                yield links(pa.Table.from_batches([*kept, batch.slice(0, breaks[-1])]))
                kept = []
            kept.append(batch.slice(breaks[-1] if len(breaks) else 0))
        if kept:
            yield links(pa.Table.from_batches(kept))

    return placed.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, "a long, b long")


def _choices(total: int, radius: int) -> list[int]:
    """Masks of the blocks in which two fingerprints may agree, enough of them that a value of such
    blocks has no more than GROUP of ``total`` evenly spread fingerprints."""
    agree = 1
    while total >> (64 * agree // (agree + radius)) > GROUP:
        agree += 1
    blocks = agree + radius
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [int(np.uint64(sum(c)).view(np.int64)) for c in combinations(masks, agree)]


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(a, b): links of distinct fingerprints (doc_id, fingerprint) that differ in at most ``radius`` bits.

    Not every such pair is returned, but they join the same documents to components.
    """
    ship_library(prints.sparkSession)
    masks = _choices(prints.count(), radius)
    choice = F.explode(F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(masks))))
    keyed = prints.select("doc_id", "fingerprint", choice.alias("_c")).select("doc_id", "fingerprint", "_c.*")
    large = materialize(
        keyed.groupBy("choice", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > TREE)
        .select("choice", "value", F.ceil(F.col("n") / (TREE // 2)).cast("int").alias("parts")),
        "large-groups",
    )
    part = F.coalesce(F.pmod(F.xxhash64("fingerprint"), "parts"), F.lit(0)).cast("int")
    placed = keyed.join(large, ["choice", "value"], "left").withColumn("part", part)
    columns = ["choice", "value", "part", "query", "fingerprint", "doc_id"]
    found = materialize(_tree_links(placed.withColumn("query", F.lit(False)).select(columns), False), "tree-links")
    if large.isEmpty():
        return found
    joined = components(found).withColumnsRenamed({"node": "doc_id"})
    members = materialize(placed.where("parts is not null").join(joined, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id")), "large-groups")
    sizes = members.groupBy("choice", "value", "root").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("choice", "value").agg(F.max_by("root", F.struct("n", "root")).alias("main"))
    others = members.join(main, ["choice", "value"]).where("root <> main")
    asked = others.withColumn("_p", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("_p <> part").withColumn("part", F.col("_p").cast("int"))
    both = members.withColumn("query", F.lit(False)).select(columns).union(asked.withColumn("query", F.lit(True)).select(columns))
    return found.union(materialize(_tree_links(both, True), "tree-links"))


def simhash_components(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    The fingerprint is written as 16 hexadecimal digits. Fingerprints that differ in at most ``radius``
    bits are linked, and component_id is the smallest doc_id that can be reached over links.
    Texts without words have fingerprint 0 and are linked like all others. Repeated rows are returned
    as often as they occur. Rows without a doc_id get the component of rows with their very
    fingerprint, or null if there are none. Other columns aren't read; an empty table gives an empty one.
    """
    prints = materialize(fingerprints(docs), "fingerprints")
    groups = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")), "fingerprint-groups")
    distinct = groups.where("first is not null").select(F.col("first").alias("doc_id"), "fingerprint")
    roots = components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "first")
    known = groups.join(roots, "first", "left").select("fingerprint", "n", F.coalesce("root", "first").alias("component_id"))
    rows = join_counted(prints, materialize(known, "fingerprint-groups"), "fingerprint", "n", prints.count())
    return rows.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_components(spark, folder: str) -> DataFrame:
    """SimHash components of all documents of a folder."""
    return simhash_components(spark.read.parquet(f"{folder}/documents.parquet"))
