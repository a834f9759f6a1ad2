"""Targets against a plain loop, and what the mix takes of each source."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cadenza.llm.mixing import WEIGHTS, document_mix, mix, schedule, targets


def plain_targets(sizes: dict, share: float = 1.5) -> dict:
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(order)}
    capped: dict = {}
    while True:
        rest = [s for s in order if s not in capped]
        left = share * sum(sizes.values()) - sum(capped.values())
        out = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if out[s] > 2 * sizes[s]]
        if not over:
            return capped | out
        capped |= {s: 2 * sizes[s] for s in over}


def test_targets(spark):
    for sizes in ({"a": 100, "b": 5000, "c": 900, None: 300, "é": 10}, {"a": 7}, {"a": 0, "b": 10}, {c: 100 for c in "abcdefg"}):
        got = {r.source: r.target for r in targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()}
        want = plain_targets(sizes)
        assert all(abs(got[s] - want[s]) < 1e-6 for s in sizes)


def test_taken_words_meet_the_targets(spark):
    rows = [(i, "word " * (i % 17) + "end" * (i % 2), "abc"[i % 3], 0) for i in range(500)] + [(900, None, "a", 0), (901, " \t", None, 0), (1, "twice here", "b", 0), (1, "twice here", "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").drop("size")
    plan = schedule(docs).collect()
    assert len(plan) == len(rows)
    taken, target = Counter(), {}
    for r in plan:
        assert r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    words = defaultdict(int)
    for r in mix(docs).collect():
        words[r.source] += len(r.text.split())
    assert all(words[s] == taken[s] for s in words)
    assert schedule(docs.limit(0)).count() == 0


def test_partitions_make_no_difference(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    for n in (4, 16, 211):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        found.append(([r.doc_id for r in mix(docs).select("doc_id").collect()], sorted(map(str, document_mix(spark, odd).collect()))))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] == found[2]
    plan = {r.doc_id: r.taken for r in schedule(docs).select("doc_id", "taken").collect()}
    assert {r.doc_id: r.taken for r in document_mix(spark, odd).collect()} == plan


def test_positions_follow_the_weights(spark):
    """Halfway through training, a source with a falling weight has had more than half of its words."""
    docs = spark.createDataFrame([(i, "word", "abc"[i % 3]) for i in range(3000)], "doc_id long, text string, source string")
    rows = schedule(docs).select("source", F.explode("starts").alias("s")).where("s.words > 0").collect()
    for source, slope in zip("abc", (-0.5, 0.0, 0.5)):
        positions = [r.s.position for r in rows if r.source == source]
        share = sum(p < 0.5 for p in positions) / len(positions)
        assert abs(share - (0.5 - slope / 4)) < 0.02 and min(positions) >= 0 and max(positions) <= 1
