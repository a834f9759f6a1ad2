"""Groups of spelling variants: words that differ from a much more frequent word by one edit.

Letters are hashed to a few symbols, which leaves few enough strings within one edit of a word to write
them all out. A word's neighbours are among the words that reduce to one of these strings; the original
spellings then decide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import materialize

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = SMALL + "".join(map(chr, range(0xC0, 0x100)))
SYMBOLS = "012345"


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, run): every run of Latin letters in a text, with A to Z in lower case."""
    runs = F.regexp_extract_all(F.translate(F.col("text").cast("string"), CAPITALS, SMALL), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run"))


def word_counts(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n): words of enough letters that occur often enough."""
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of words (word, n) that differ by one letter inserted, deleted
    or replaced, in both directions.

    Of two words of unequal length, the longer one reaches the other by a deletion. So each word writes out
    its reduced form, and that with every letter deleted and replaced. Each string has few
    originals, as a distinct word is there once however often it occurs.
    """
    reduced = F.translate("word", LETTERS, "".join(SYMBOLS[ord(c) % len(SYMBOLS)] for c in LETTERS))
    keyed = words.select("word", "n", reduced.alias("reduced"))
    changes = F.array(*(F.lit(s) for s in ("", *SYMBOLS)))

    def changed(at):
        before, after = F.substr("reduced", F.lit(1), at - 1), F.substr("reduced", at + 1)
        return F.transform(changes, lambda symbol: F.xxhash64(F.concat(before, symbol, after)))

    around = F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), F.length("reduced")), changed)))
    asked = keyed.select("word", "n", F.explode(around).alias("key"))
    known = keyed.select(F.xxhash64("reduced").alias("key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = asked.join(known, "key").where((F.length("near") <= F.length("word")) & (F.levenshtein("word", "near", 1) == 1))
    there = F.struct("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Words of one length find each other.
    both = F.when(F.length("near") < F.length("word"), F.array(there, back)).otherwise(F.array(there))
    return found.select(F.explode(both).alias("pair")).select("pair.*")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form (word, form): the last word on the way over forms.

    Each round doubles how far a word has come. A form occurs at least twice as often as
    its word, so the way is short and has no loops.
    """
    ways = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = materialize(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        ways = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return ways


def spelling_groups(words: DataFrame, ratio: int = 2) -> DataFrame:
    """For each word (word, n), the more frequent word that it is probably a misspelling of.

    Returns word; form, the most frequent word one edit away (the first in code-point order of equals)
    if it occurs at least ``ratio`` times as often, else null; root, the last word reached over forms, or
    the word itself; n; n_near, how many words are one edit away; and form_n, the form's n.
    ``words`` holds each word once; words without neighbours have themselves as root. An empty table gives an
    empty one.
    """
    words = materialize(words.select("word", "n"), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    near = words.join(near, "word", "left").withColumn("form_n", -F.col("best.order"))
    taken = F.col("form_n") >= ratio * F.col("n")
    groups = materialize(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(taken, F.col("best.form")).alias("form"), F.when(taken, F.col("form_n")).alias("form_n")), "spelling-forms")
    ends = roots(groups.where("form is not null"))
    return groups.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
