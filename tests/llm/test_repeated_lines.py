"""Repeated lines against comparing all lines."""

import random

from pyspark.sql import functions as F

from cadenza.llm.repeated_lines import count_bits, drop_repeated_lines, reworded_lines, similar_lines, within_edits


def test_automaton_equals_edit_distance(spark):
    draw = random.Random(8)
    rows = []
    for _ in range(300):
        a = draw.choices("ab", k=draw.randint(0, 9))
        b = list(a)
        for _ in range(draw.randint(0, 4)):
            at = draw.randint(0, len(b))
            b[at : at + draw.randint(0, 1)] = draw.choices("ab", k=draw.randint(0, 1))
        rows.append((a, b))
    t = spark.createDataFrame(rows, "a array<string>, b array<string>")
    exact = F.levenshtein(F.array_join("a", ""), F.array_join("b", ""))
    for edits in (1, 2, 3):
        assert t.where(within_edits(F.col("a"), F.col("b"), edits) != (exact <= edits)).count() == 0


def test_join_finds_all_pairs(spark):
    draw = random.Random(9)
    lines = {"".join(draw.choices("abcde ", k=30)) for _ in range(40)}
    for line in sorted(lines):
        for _ in range(3):
            chars = list(line)
            for _ in range(draw.randint(1, 3)):
                at = draw.randrange(len(chars))
                chars[at : at + draw.randint(0, 1)] = draw.choices("abcde", k=draw.randint(0, 1))
            lines.add("".join(chars))
    table = spark.createDataFrame(list(enumerate(sorted(lines))), "line_id long, line string").withColumn("counts", count_bits(F.col("line")))
    for edits in (1, 2):
        got = set(map(tuple, similar_lines(table, edits).collect()))
        a, b = table.alias("a"), table.alias("b")
        close = (F.levenshtein("a.line", "b.line") <= edits) & (F.length("a.line") >= 24) & (F.length("b.line") >= 24)
        assert got == set(map(tuple, a.join(b, F.col("a.line_id") < F.col("b.line_id")).where(close).select("a.line_id", "b.line_id").collect()))


def test_documents_keep_first_lines(spark):
    long = "A line that is long enough to be compared."
    rows = [(2, f"own\n{long}\n\n{long}", 1), (1, f"first\n{long}", 1), (3, long.replace("long", "lung") + "\nnew", 1), (4, None, 1), (5, "", 1), (6, "first", 1), (None, "own\nlast", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, position int")
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert got == {1: f"first\n{long}", 2: "own\n", 3: "new", 4: None, 5: "", 6: "", None: "last"}
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_replaced_words_and_numbers(spark):
    line = "The committee met on day 17 of the month to discuss the budget for the coming year and the next steps."
    chinese = "今天的会议讨论了明年的预算以及接下来的工作安排和人员分配的问题"
    other = line.replace("17", "28").replace("committee", "board").replace("budget", "weather")
    rows = [(1, line), (2, line.replace("17", "28")), (3, line.replace("budget", "expenditure")), (4, other), (5, chinese), (6, chinese.replace("预算", "计划"))]
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: line, 2: "", 3: "", 4: other, 5: chinese, 6: ""}


def test_reworded_lines_equal_comparing_all(spark):
    draw = random.Random(10)
    words = [f"w{i:03}" for i in range(300)]
    lines = []
    for _ in range(30):
        base = draw.choices(words, k=draw.randint(8, 70))
        for _ in range(6):
            text = list(base)
            for _ in range(draw.randint(0, len(base) // 8)):
                at = draw.randrange(len(text))
                text[at : at + draw.randint(0, 1)] = draw.choices(words, k=draw.randint(0, 1))
            lines.append(text)
    lines = [list(x) for x in dict.fromkeys(map(tuple, lines)) if len(x) >= 8]

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        return row[-1]

    expected = {j for j, b in enumerate(lines) if any(distance(a, b) <= (min(len(a), len(b)) + 8) // 16 for a in lines[:j])}
    rows = [(i, (i, 0, 0), " ".join(x)) for i, x in enumerate(lines)]
    table = spark.createDataFrame(rows, "line_id long, first struct<id: long, text_key: long, position: int>, line string")
    assert 20 < len(expected) < len(lines) - 30
    assert {r.line_id for r in reworded_lines(table).collect()} == expected
