"""Lines that occur again in a corpus, exactly or but for a few characters.

A join by edit distance without comparing all lines. A line is cut into one segment more than edits
are allowed, so at least one segment of a similar line is intact. Segments are indexed by the line's
length, their number and their hash. Each line then looks up only those of its substrings that could
be such a segment. Pairs that meet are verified by an automaton that keeps, for each number of edits,
one bit for each diagonal of the band that the edits allow, and moves all diagonals at once.

Lines may also differ by whole words, and by more of them the longer they are. A changed word touches
two pairs of neighbouring words at most. If every line is indexed by its longest pairs, one more than
the allowed changes can touch, similar lines share one of these.

Everything is built from Spark's own functions, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.session import materialize

EDITS = 1
# Shorter lines only count as repeated if they are equal: headings and single words differ by little.
LEAST_CHARS = 24
# One word in so many may be replaced, left out or put in, rounded: the first from 8 words on.
WORDS_PER_EDIT = 16
# Scripts written without spaces, where each character counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
# Characters whose counts must nearly agree before two lines are compared.
COUNTED = "etaoinshrdlcumpg"


def _segment(length: Column, i: int, edits: int) -> tuple[Column, Column]:
    """Start and length of segment i of a line: even parts, the last ones longer by one."""
    parts = edits + 1
    size, longer = F.floor(length / parts), length % parts
    return size * i + F.greatest(F.lit(0), F.lit(i - parts) + longer), size + F.when(F.lit(i) >= F.lit(parts) - longer, 1).otherwise(0)


def _keys(line: Column, edits: int, probe: bool) -> Column:
    """Hashes of (length, segment number, segment): a line's own segments, or with ``probe`` the
    substrings that could be a segment of a line that is up to ``edits`` shorter.

    With d characters more, segment i can have moved by at most i edits before it and edits - i
    behind it, which bounds its shift from both ends.
    """
    length, out = F.length(line), []
    for d in range(edits + 1 if probe else 1):
        for i in range(edits + 1):
            start, size = _segment(length - d, i, edits)
            shifts = range(max(-i, d - (edits - i)), min(i, d + edits - i) + 1) if probe else (0,)
            out += [F.xxhash64(length - d, F.lit(i), F.substr(line, (start + s + 1).cast("int"), size.cast("int"))) for s in shifts]
    return F.array(*out)


def count_bits(line: Column) -> Column:
    """Two bits for each counted character: its number modulo 4 in Gray code, so that one character
    more or less flips one bit."""
    bits = F.lit(0).cast("long")
    for i, c in enumerate(COUNTED):
        n = (F.length(line) - F.length(F.replace(line, F.lit(c), F.lit("")))) % 4
        bits = bits.bitwiseXOR(F.shiftleft(n.bitwiseXOR(F.shiftright(n, 1)).cast("long"), 2 * i))
    return bits


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether at most ``edits`` insertions, deletions and replacements turn one array of characters
    into the other.

    After i characters of b, bit d + edits of state e says whether the first i + d characters of a
    match them with at most e edits.
    """
    band = (1 << (2 * edits + 1)) - 1
    start = F.struct(*[F.lit(((1 << (e + 1)) - 1) << edits).alias(f"r{e}") for e in range(edits + 1)])

    def step(state: Column, x: Column) -> Column:
        equal = F.lit(0)
        for d in range(-edits, edits + 1):
            equal = equal + F.when(F.get(a, x.i + d) == x.c, 1 << (d + edits)).otherwise(0)
        old = [state[f"r{e}"] for e in range(edits + 1)]
        new = [old[0].bitwiseAND(equal)]
        for e in range(1, edits + 1):
            kept, less = old[e].bitwiseAND(equal), old[e - 1]
            new.append(kept.bitwiseOR(less).bitwiseOR(F.shiftright(less, 1)).bitwiseOR(F.shiftleft(new[-1], 1)).bitwiseAND(F.lit(band)))
        return F.struct(*[r.alias(f"r{e}") for e, r in enumerate(new)])

    numbered = F.transform(b, lambda c, i: F.struct(c.alias("c"), i.alias("i")))
    goal = F.size(a) - F.size(b) + edits
    reached = F.aggregate(numbered, start, step, lambda s: s[f"r{edits}"])
    return goal.between(0, 2 * edits) & (reached.bitwiseAND(F.element_at(F.array(*[F.lit(1 << i) for i in range(2 * edits + 1)]), F.greatest(F.lit(1), F.least(goal + 1, F.lit(2 * edits + 1))))) != 0)


def _occurrences(docs: DataFrame) -> DataFrame:
    """Every line that isn't blank: the document (id, text_key), its position, and 128 bits for the line."""
    lines = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("id"), F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("position", "line"))
    return lines.where(F.trim("line") != "").withColumns({"k1": F.xxhash64("line"), "k2": F.xxhash64(F.lit("second"), "line")})


def similar_lines(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """Pairs (a, b) of ids from a stored table (line_id, line, counts) whose lines differ by 1 to
    ``edits`` edits; counts comes from ``count_bits``.

    Lines are taken to be distinct. Those shorter than LEAST_CHARS take no part.
    """
    counted = lines.where(F.length("line") >= LEAST_CHARS)
    index = counted.select(F.col("line_id").alias("a"), F.col("counts").alias("counts_a"), F.explode(_keys(F.col("line"), edits, False)).alias("key"))
    probes = counted.select(F.col("line_id").alias("b"), F.col("counts").alias("counts_b"), F.explode(F.array_distinct(_keys(F.col("line"), edits, True))).alias("key"))
    close = F.bit_count(F.col("counts_a").bitwiseXOR(F.col("counts_b"))) <= 2 * edits
    met = index.join(probes, (index["key"] == probes["key"]) & (F.col("a") != F.col("b")) & close)
    pairs = materialize(met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "line-pairs")
    wanted = pairs.select(F.col("a").alias("line_id")).union(pairs.select("b")).distinct()
    found = materialize(counted.select("line_id", "line").join(wanted, "line_id").select("line_id", F.split("line", "").alias("chars")), "compared-lines")
    both = pairs.join(found.toDF("a", "chars_a"), "a").join(found.toDF("b", "chars_b"), "b")
    return both.where(within_edits(F.col("chars_a"), F.col("chars_b"), edits)).select("a", "b")


def word_codes(line: Column) -> Column:
    """A number for each word of a line: a hash, with the word's length in the last 6 bits."""
    # Only characters of three bytes and more can belong to an unspaced script.
    words = F.when(F.octet_length(line) > F.length(line) + 1, F.split(line, f" |(?={UNSPACED})")).otherwise(F.split(line, " "))
    return F.transform(words, lambda w: F.xxhash64(w).bitwiseAND(F.lit(-64)).bitwiseOR(F.least(F.length(w), F.lit(63)).cast("long")))


def word_edits(words: Column) -> Column:
    """How many words may differ in a line of so many."""
    return F.floor((words + WORDS_PER_EDIT // 2) / WORDS_PER_EDIT).cast("int")


def _word_pairs(codes: Column, edits: Column) -> Column:
    """The longest pairs of neighbouring words, which tend to be the rarest: one more than ``edits``
    can touch. The last word has the line's end for a neighbour."""

    def pair(a: Column, b: Column) -> Column:
        b = F.coalesce(b, F.lit(0).cast("long"))
        shortness = F.lit(127) - a.bitwiseAND(F.lit(63)) - b.bitwiseAND(F.lit(63))
        return F.shiftleft(shortness.cast("long"), 56).bitwiseOR(F.xxhash64(a, b).bitwiseAND(F.lit((1 << 56) - 1)))

    pairs = F.zip_with(codes, F.slice(codes, F.lit(2), F.size(codes)), pair)
    return F.array_distinct(F.slice(F.sort_array(pairs), F.lit(1), 2 * edits + 1))


def _as_characters(codes: Column) -> Column:
    """A string with one character for each word, to compare words by Spark's edit distance. Two
    different words get the same character with a chance of 1 in 53,248."""
    digits = F.transform(codes, lambda c: F.lpad(F.hex(F.pmod(F.shiftright(c, 6), F.lit(0xD000)) + 32), 4, "0"))
    return F.decode(F.unhex(F.array_join(digits, "")), "UTF-16BE")


def reworded_lines(lines: DataFrame) -> DataFrame:
    """line_id of every line that differs from an earlier one by no more words than ``word_edits``
    allows the shorter of both.

    ``lines`` is a stored table (line_id, first, line) of distinct lines, in the order of first. Each
    line is compared with the most similar of those it meets, and only if that fails with all others,
    so that many versions of one line aren't all compared with each other.
    """
    # Each word flips one of 64 bits, so a replaced one changes two at most.
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(c, 6).bitwiseAND(F.lit(63)).cast("int"))

    def indexed(codes: Column) -> Column:
        edits = word_edits(F.size(codes))
        bits = F.aggregate(codes, F.lit(0).cast("long"), lambda s, c: s.bitwiseXOR(bit(c)))
        return F.struct(edits.alias("edits"), bits.alias("bits"), _word_pairs(codes, edits).alias("keys"))

    # As an array of one element, a line's codes are computed once for all that is made of them.
    entries = F.inline(F.transform(F.array(word_codes(F.col("line"))), indexed))
    index = materialize(lines.where(F.length("line") >= LEAST_CHARS).select("line_id", F.col("first.id").alias("doc"), entries), "line-index")
    keyed = index.where("edits > 0").select("line_id", "doc", "edits", "bits", F.explode("keys").alias("key"))

    def met(later: DataFrame) -> DataFrame:
        a, b = keyed.toDF("a", "doc_a", "edits_a", "bits_a", "key"), later.toDF("b", "doc_b", "edits_b", "bits_b", "key")
        apart = F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b")))
        both = a.join(b, (a["key"] == b["key"]) & (F.col("a") != F.col("b")) & (F.col("doc_a") <= F.col("doc_b")) & (apart <= 2 * F.least("edits_a", "edits_b")))
        return both.select("a", "b", apart.alias("apart"))

    def alike(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.col("a").alias("line_id")).union(pairs.select("b")).distinct()
        codes = word_codes(F.col("line"))
        found = materialize(lines.join(wanted, "line_id").select("line_id", "first", _as_characters(codes).alias("words")), "compared-lines")
        both = pairs.join(found.toDF("a", "first_a", "words_a"), "a").join(found.toDF("b", "first_b", "words_b"), "b")
        allowed = word_edits(F.least(F.length("words_a"), F.length("words_b")))
        return both.where((F.col("first_a") < F.col("first_b")) & F.call_function("levenshtein", F.col("words_a"), F.col("words_b"), allowed).between(0, allowed)).select(F.col("b").alias("line_id"))

    nearest = materialize(met(keyed).groupBy("b").agg(F.min(F.struct("apart", "a")).alias("nearest")).select(F.col("nearest.a").alias("a"), "b"), "line-pairs")
    sure = materialize(alike(nearest).distinct(), "reworded-lines")
    open_ = nearest.select(F.col("b").alias("line_id")).join(sure, "line_id", "left_anti")
    others = materialize(met(keyed.join(open_, "line_id", "left_semi")).select("a", "b").distinct(), "line-pairs")
    return sure.union(alike(others)).distinct()


def find_repeats(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """Positions (from 0) of repeated lines in each document that has any: id, text_key, repeated.

    Documents stand in the order of doc_id, null last, then of a hash of the text. A line is repeated
    if an equal line, one within ``edits`` characters or one that differs by few words for its length
    stands before it in this order. Blank lines never are.
    Rows that repeat both doc_id and text are one document.
    """
    occurrences = _occurrences(docs)
    first = F.min(F.struct("id", "text_key", "position")).alias("first")
    lines = occurrences.groupBy("k1", "k2").agg(first, F.count(F.lit(1)).alias("times"), F.any_value("line").alias("line"))
    lines = materialize(lines.withColumns({"line_id": F.monotonically_increasing_id(), "counts": count_bits(F.col("line"))}), "lines", "zstd")
    # An edit changes two words at most, where it joins or parts them. Lines that may differ by so many need no other comparison.
    spaces = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    few = word_edits(spaces + 1 - edits) < 2 * edits
    alike = materialize(similar_lines(lines.where(few).select("line_id", "line", "counts"), edits), "similar-lines")
    firsts = lines.select("line_id", "first")
    ordered = alike.join(firsts.toDF("a", "first_a"), "a").join(firsts.toDF("b", "first_b"), "b")
    later = ordered.select(F.when(F.col("first_a") > F.col("first_b"), F.col("a")).otherwise(F.col("b")).alias("line_id"))
    later = later.union(reworded_lines(lines.select("line_id", "first", "line"))).distinct().withColumn("near", F.lit(True))
    judged = lines.select("k1", "k2", "line_id", "first", "times").join(later, "line_id", "left").where("times > 1 or near")
    again = occurrences.drop("line").join(judged, ["k1", "k2"]).where(F.col("near") | (F.struct("id", "text_key", "position") != F.col("first")))
    return again.groupBy("id", "text_key").agg(F.collect_set("position").alias("repeated"))


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """Documents without their repeated lines. Adds repeated, the positions of the lines taken out;
    other columns stay. A null text stays null, and a text of repeated lines alone becomes empty."""
    names = [c for c in docs.columns if c != "repeated"]
    keyed = docs.withColumns({"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)), "_key": F.xxhash64("text"), "_lines": F.split("text", "\n")}).drop("text", "repeated")
    found = find_repeats(docs, edits).toDF("_id", "_key", "repeated")
    joined = keyed.join(found, ["_id", "_key"], "left")
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("repeated"))
    rest = F.array_join(F.transform(stay, lambda i: F.get(F.col("_lines"), i)), "\n")
    text = F.when(F.col("repeated").isNull(), F.array_join("_lines", "\n")).otherwise(rest)
    return joined.withColumn("text", text).select(*names, F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated"))


def document_lines(spark, folder: str) -> DataFrame:
    """Every document without the lines that stand in an earlier one, or earlier in itself."""
    return drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
