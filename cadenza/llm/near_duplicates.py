"""Near-duplicate documents by probability Jaccard similarity of their word shingles.

A shingle's weight is how often it occurs in the text. ProbMinHash lets every shingle arrive at
random times, at a rate equal to its weight, each time in a random register; a register keeps the
first arrival. Two texts agree in a register with a probability equal to their similarity. A text's
shingles stop arriving once all its registers have earlier arrivals. Texts that agree in a band of
registers are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.words import find_words, mix, pieces, shingles
from cadenza.operators.components import components
from cadenza.session import materialize, ship_library

WIDTH = 5
SIMILARITY = 0.8
# Two texts of similarity 0.8 share a band but for a chance of 3 in a million, and 10 on average.
BANDS, BAND_ROWS = 32, 5

# A second index for texts that share a bucket without being alike, such as those that quote the same
# passage. Texts of similarity 0.8 agree in 38 of 64 registers and more but for a chance of 1 in 10,000,
# so they share one of their 27 rarest entries.
SECOND_REGISTERS, LEAST_EQUAL = 64, 38

MEMBERS_PER_TASK = 500
# Larger groups are dealt to parts of about so many texts, or bytes of text. Two parts meet in a block.
PART_TEXTS, PART_BYTES = 2048, 8_000_000


# The tables here grow with the corpus. Their joins are merges, so that the driver doesn't collect one of
# them for a broadcast: Spark takes a stored table's compressed size for its real one.
def _merged(rows: DataFrame) -> DataFrame:
    return rows.hint("merge")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    return _merged(materialize(rows, name))


def weighted_shingles(column: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in rising order, their counts, and where each text's begin."""
    runs, rows = shingles(find_words(column), width)
    text = np.repeat(np.arange(len(column)), np.diff(rows))
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    weights = np.diff(np.append(first, len(runs)))
    return runs[first], weights.astype(np.float64), np.searchsorted(text[first], np.arange(len(column) + 1))


def signatures(runs: np.ndarray, weights: np.ndarray, rows: np.ndarray, registers: int) -> np.ndarray:
    """ProbMinHash: the shingle that arrives first in each register, a row for each text."""
    n = len(rows) - 1
    text = np.repeat(np.arange(n), np.diff(rows))
    first, owner = np.full(n * registers, np.inf), np.zeros(n * registers, np.uint64)
    shingle, rate, time = runs, weights, np.zeros(len(runs))
    step, block = 0, 1
    while len(shingle):
        numbers = mix(shingle[:, None] + np.arange(step + 1, step + block + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        waits = -np.log(((numbers >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52) / rate[:, None]
        times = time[:, None] + np.cumsum(waits, axis=1)
        register = text[:, None] * registers + (mix(numbers) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, register.ravel(), times.ravel())
        won = times == first[register]
        owner[register[won]] = np.broadcast_to(shingle[:, None], won.shape)[won]
        time = times[:, -1]
        open_ = time < first.reshape(n, registers).max(1)[text]
        shingle, rate, time, text = shingle[open_], rate[open_], time[open_], text[open_]
        step, block = step + block, min(2 * block, 64)
    return owner.reshape(n, registers)


def probability_jaccard(a: np.ndarray, wa: np.ndarray, b: np.ndarray, wb: np.ndarray) -> float:
    """Exact similarity of two weighted sets with sorted elements: the sum over common elements i
    of 1 / sum over all j of max(wa[j] / wa[i], wb[j] / wb[i])."""
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    x, y = wa[i], wb[j]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    ratio = x / y
    from_ = np.searchsorted(ratio, ratio)  # from here on, x[j] / x[i] is the larger
    xs, ys = np.cumsum(x), np.concatenate([[0], np.cumsum(y)])
    above = xs[-1] - np.concatenate([[0], xs])[from_]
    return float((1 / ((wa.sum() - xs[-1] + above) / x + (wb.sum() - ys[-1] + ys[from_]) / y)).sum())


def _text_keys() -> tuple[Column, Column]:
    """128 bits that stand for a text."""
    return F.xxhash64("text").alias("h1"), F.xxhash64(F.lit("second"), "text").alias("h2")


def _sketches(docs: DataFrame) -> DataFrame:
    """doc_id, h1, h2 and bands of every text that isn't null."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null").select("doc_id", *_text_keys(), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = np.arange(1, BAND_ROWS + 1, dtype=np.uint64)
        for batch in batches:
            for a, b in pieces(batch.column("text")):
                part = batch.slice(a, b - a)
                runs, weights, at = weighted_shingles(part.column("text"))
                owners = signatures(runs, weights, at, BANDS * BAND_ROWS).reshape(len(part), BANDS, BAND_ROWS)
                keys = mix(mix(owners + salt).sum(2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                full = np.diff(at) > 0
                ends = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
                bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[full].ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], bands], names=["doc_id", "h1", "h2", "bands"])

    return rows.mapInArrow(run, "doc_id long, h1 long, h2 long, bands array<long>")


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of pairs (node, head) whose texts reach the similarity. A head of many nodes is dealt
    to several tasks, with a copy of its text for each."""
    chunks = pairs.groupBy("head").agg(F.ceil(F.count(F.lit(1)) / MEMBERS_PER_TASK).cast("int").alias("chunks"))
    dealt = pairs.join(chunks, "head").withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"))
    heads = texts.withColumnsRenamed({"node": "head", "text": "head_text"}).join(chunks, "head")
    heads = heads.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    both = dealt.join(texts, "node").join(_merged(heads.drop("chunks")), ["head", "chunk"]).select("node", "head", "text", "head_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in pieces(batch.column("text")):
                part = batch.slice(a, b - a)
                sides = [weighted_shingles(part.column(c)) for c in ("text", "head_text")]
                ok = []
                for i in range(len(part)):
                    (x, wx), (y, wy) = ((runs[at[i] : at[i + 1]], w[at[i] : at[i + 1]]) for runs, w, at in sides)
                    ok.append(probability_jaccard(x, wx, y, wy) >= similarity)
                yield part.select(["node", "head"]).filter(pa.array(ok, pa.bool_()))

    return both.mapInArrow(run, "node long, head long")


def _texts_of(nodes: DataFrame, texts: DataFrame, docs: DataFrame) -> DataFrame:
    """node and text of the given nodes."""
    wanted = nodes.join(texts.drop("bands"), "node")
    source = docs.select(F.col("doc_id").cast("long").alias("first_id"), F.col("text").cast("string")).select("first_id", *_text_keys(), "text")
    same = [source.h1 == wanted.h1, source.h2 == wanted.h2, source.first_id.eqNullSafe(wanted.first_id)]
    return _merged(source).join(wanted, same).select("node", "text")


def _compare_with_heads(buckets: DataFrame, texts: DataFrame, docs: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Compare each text of a bucket (bucket, node, meets) with the bucket's head.

    The head is the text that meets most others: the likely origin of copies, or the text with the
    least of its own beside a common passage. Returns the pairs (node, head) that are alike, and
    the rows of texts that are unlike their head.
    """
    heads = buckets.groupBy("bucket").agg(F.max(F.struct("meets", "node")).alias("head"))
    met = buckets.join(heads.select("bucket", F.col("head.node").alias("head")), "bucket").where("node <> head")
    pairs = _stored(met.select("node", "head").distinct(), "pairs")
    found = _stored(_texts_of(pairs.select("node").union(pairs.select("head")).distinct(), texts, docs), "compared-texts")
    alike = _stored(_verified(pairs, found, similarity).distinct(), "alike")
    return alike, _stored(met.join(alike, ["node", "head"], "left_anti").select("bucket", "node", "meets"), "buckets")


def _rare_buckets(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Buckets (bucket, node) of texts (node, text) that share one of their rarest registers, and all
    registers (node, marks) of each text, cut to 16 bits.

    Registers are ordered by how many texts agree in them. Two texts that agree in LEAST_EQUAL of
    them share one among the first of both, and it is the rarest they share. A passage that many
    texts quote thus brings only those together that have little else.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.arange(SECOND_REGISTERS, dtype=np.uint64)
        for batch in batches:
            for a, b in pieces(batch.column("text")):
                part = batch.slice(a, b - a)
                keys = mix(signatures(*weighted_shingles(part.column("text")), SECOND_REGISTERS) + place).view(np.int64)
                ends = pa.array(np.arange(len(part) + 1, dtype=np.int32) * SECOND_REGISTERS)
                marks = pa.array([row.tobytes() for row in keys.astype(np.uint16)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("node"), pa.ListArray.from_arrays(ends, pa.array(keys.ravel())), marks], names=["node", "keys", "marks"])

    registers = _stored(found.mapInArrow(run, "node long, keys array<long>, marks binary"), "registers")
    keyed = registers.select("node", F.explode("keys").alias("bucket"))
    sizes = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = keyed.join(sizes, "bucket").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("size", "bucket"))).alias("shared"))
    # Registers in which a text agrees with no other come first in its order.
    first = F.greatest(F.lit(0), F.size("shared") - LEAST_EQUAL + 1)
    return shared.select(F.explode(F.slice("shared", F.lit(1), first)["bucket"]).alias("bucket"), "node"), registers.select("node", "marks")


def _in_blocks(rows: DataFrame, group: str, size: Column, limit: int) -> DataFrame:
    """Deal the texts (node) of each group of two and more to blocks (group, low, high), so that any
    two texts of a group meet in one and a block holds about twice the limit at most."""
    parts = rows.groupBy(group).agg(F.ceil(F.sum(size) / limit).cast("int").alias("parts"), F.count(F.lit(1)).alias("texts"))
    dealt = _merged(rows).join(parts.where("texts > 1").drop("texts"), group).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: (other != F.col("part")) | (F.col("parts") == 1))
    return dealt.withColumn("other", F.explode(others)).withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("parts", "part", "other")


def spanning_links(marks: np.ndarray, alike: Callable[[int, np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links from all texts (rows of registers) that are connected to the first of them, one less than
    texts at most.

    Two texts are connected if they agree in LEAST_EQUAL registers and ``alike(text, others)`` says so.
    A text that is joined is compared only with those that aren't yet.
    """
    rest, found = np.arange(len(marks)), [(np.empty(0, int), np.empty(0, int))]
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        joined = [first]
        while joined and len(rest):
            i = joined.pop()
            near = (marks[rest] == marks[i]).sum(1) >= LEAST_EQUAL
            if alike is not None and near.any():
                near[near] = alike(i, rest[near])
            if near.any():
                found.append((rest[near], np.full(near.sum(), first)))
                joined += rest[near].tolist()
                rest = rest[~near]
    a, b = zip(*found, strict=True)
    return np.concatenate(a), np.concatenate(b)


def _marks(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, SECOND_REGISTERS)


def _close_groups(buckets: DataFrame, registers: DataFrame) -> DataFrame:
    """(node, root) of texts whose registers allow the similarity, directly or over others of their bucket."""
    blocks = _in_blocks(buckets, "bucket", F.lit(1), PART_TEXTS).join(registers, "node")
    blocks = blocks.groupBy("bucket", "low", "high").agg(F.collect_list(F.struct("node", "marks")).alias("members"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                texts = batch.column("members").slice(i, 1).flatten()
                node = texts.field("node").to_numpy(zero_copy_only=False)
                # Buckets of much the same texts then link them to the same one.
                order = np.argsort(node)
                node = node[order]
                a, b = spanning_links(_marks(texts.field("marks"))[order])
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], names=["a", "b"])

    # A text's buckets may link it to several others. It keeps the first of them, which the rest are
    # linked to instead. So texts that share many buckets don't bring as many links each.
    firsts = blocks.select("members").mapInArrow(run, "a long, b long").groupBy("a").agg(F.array_sort(F.collect_set("b")).alias("b"))
    ends = F.concat(F.array("a"), F.slice("b", F.lit(2), F.size("b")))
    return components(firsts.select(F.explode(ends).alias("a"), F.col("b")[0].alias("b")).distinct())


class _Sets:
    """Weighted shingles of the texts of a block, to compare one text with many."""

    def __init__(self, column: pa.Array) -> None:
        parts = [weighted_shingles(column.slice(a, b - a)) for a, b in pieces(column)]
        self.runs, self.weights = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
        self.at = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[2]) for p in parts]))])
        numbers, self.number = np.unique(self.runs, return_inverse=True)
        self.weight_of = np.zeros(len(numbers))
        text = np.repeat(np.arange(len(column)), np.diff(self.at))
        self.total = np.bincount(text, self.weights, len(column))

    def alike(self, i: int, others: np.ndarray, similarity: float) -> np.ndarray:
        """Which of the other texts reach the similarity with text i. No text is empty."""
        own = slice(self.at[i], self.at[i + 1])
        self.weight_of[self.number[own]] = self.weights[own]
        sizes = self.at[others + 1] - self.at[others]
        first = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) + np.repeat(self.at[others] - first, sizes)
        theirs, mine = self.weights[place], self.weight_of[self.number[place]]
        # The similarity is at most the common part of both texts' shares, and with weights of 1 alone it is known.
        common = np.add.reduceat(np.minimum(theirs / np.repeat(self.total[others], sizes), mine / self.total[i]), first)
        met = np.add.reduceat((mine > 0).astype(np.int64), first)
        plain = (sizes == self.total[others]) & (own.stop - own.start == self.total[i])
        ok = met / (sizes + (own.stop - own.start) - met) >= similarity
        for k in np.flatnonzero(~plain):
            their = slice(self.at[others[k]], self.at[others[k] + 1])
            ok[k] = common[k] >= similarity - 1e-9 and probability_jaccard(self.runs[own], self.weights[own], self.runs[their], self.weights[their]) >= similarity
        self.weight_of[self.number[own]] = 0
        return ok


def _links_in_groups(groups: DataFrame, registers: DataFrame, found: DataFrame, similarity: float) -> DataFrame:
    """Verified links (node, head) within groups (node, root), enough to join all texts that are alike."""
    texts = groups.join(found, "node").join(registers, "node")
    order = ["root", "low", "high"]
    blocks = _in_blocks(texts, "root", F.octet_length("text"), PART_BYTES).repartition(*order).sortWithinPartitions(*order)

    def links(block: pa.Table) -> pa.RecordBatch:
        block = block.combine_chunks()
        node, text, marks = (block.column(c).combine_chunks() for c in ("node", "text", "marks"))
        sets = _Sets(text)
        a, b = spanning_links(_marks(marks), lambda i, others: sets.alike(i, others, similarity))
        node = node.to_numpy()
        return pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], names=["node", "head"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, last = [], None  # the block that the next batch may continue
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in order], 1)
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(batch)]
            for a, b in zip(starts, starts[1:], strict=False):
                if waiting and tuple(keys[a]) != last:
                    yield links(pa.Table.from_batches(waiting))
                    waiting = []
                waiting.append(batch.slice(a, b - a))
                last = tuple(keys[a])
        if waiting:
            yield links(pa.Table.from_batches(waiting))

    return blocks.mapInArrow(run, "node long, head long")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row for each document: doc_id, h1, h2 (a key of its text) and class_id, the smallest
    doc_id among the documents it is linked with, directly or over others.

    Equal texts are one text from the start. A null text is alone in its class, and so is a text
    without words but for equal ones. Null ids count as larger than all others. Rows that repeat
    a doc_id are documents of their own.

    Texts of a bucket are compared with its head. Where some are unlike it, all texts of the bucket
    go to a second index by rare registers. It gathers groups of texts whose registers allow the
    similarity. Within a group, each text is compared with all that it isn't joined with yet.
    """
    ship_library(docs.sparkSession)
    sketches = _stored(_sketches(docs), "sketches")
    texts = sketches.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands"))
    texts = _stored(texts.withColumn("node", F.monotonically_increasing_id()), "texts")

    banded = texts.select("node", F.explode("bands").alias("bucket"))
    sizes = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = _merged(banded.join(sizes, "bucket"))
    shared = _stored(shared.join(shared.groupBy("node").agg(F.sum("size").alias("meets")), "node").select("bucket", "node", "meets"), "buckets")
    links, unlike = _compare_with_heads(shared, texts, docs, similarity)
    mixed = shared.join(unlike.select("bucket").distinct(), "bucket", "left_semi").select("node").distinct()
    found = _stored(_texts_of(mixed, texts, docs), "compared-texts")
    buckets, registers = _rare_buckets(found)
    groups = _stored(_close_groups(buckets, registers), "groups")
    links = links.union(_stored(_links_in_groups(groups, registers, found, similarity), "alike"))
    roots = _stored(components(links.toDF("a", "b")), "components")
    keys = texts.select("h1", "h2", "node", "first_id")
    rooted = _merged(keys.join(roots, "node"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("class_id"))
    classes = keys.join(rooted.join(least, "root").select("node", "class_id"), "node", "left")
    classes = classes.select("h1", "h2", F.coalesce("class_id", "first_id").alias("class_id"))
    none = docs.where("text is null").select(F.col("doc_id").cast("long"), *[F.lit(None).cast("long").alias(c) for c in ("h1", "h2")], F.col("doc_id").cast("long").alias("class_id"))
    return sketches.drop("bands").join(classes, ["h1", "h2"]).select("doc_id", "h1", "h2", "class_id").unionByName(none)


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep one document of each class, that of the smallest doc_id, with all its columns.

    Documents with a null text stay. Of rows that repeat both doc_id and text, one stays.
    """
    classes = near_duplicate_classes(docs, similarity).where("h1 is not null and doc_id <=> class_id")
    keep = classes.select(F.col("doc_id").alias("_id"), F.col("h1").alias("_h1"), F.col("h2").alias("_h2")).distinct()
    h1, h2 = _text_keys()
    keyed = docs.where("text is not null").withColumns({"_key1": h1, "_key2": h2, "_key": F.col("doc_id").cast("long")})
    same = [F.col("_key1") == F.col("_h1"), F.col("_key2") == F.col("_h2"), F.col("_key").eqNullSafe(F.col("_id"))]
    kept = _merged(keyed).join(keep, same, "left_semi").dropDuplicates(["_key1", "_key2", "_key"]).select(docs.columns)
    return kept.unionByName(docs.where("text is null"))


def document_near_duplicates(spark, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "class_id")
