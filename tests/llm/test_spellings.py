"""Spelling groups against comparing every word with every other."""

import random

from cadenza.llm.spellings import letter_runs, spelling_groups, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def plain_groups(words: dict[str, int]) -> set[tuple]:
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    form = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: f if f and words[f] >= 2 * words[w] else None for w, f in form.items()}
    out = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, words[w], len(near[w]), words[form[w]] if form[w] else None))
    return out


def test_groups_equal_all_pairs(spark):
    draw = random.Random(2)
    letters = "abcdeé÷ßÀx"
    words = {"aaaaa": 900, "aaaaaa": 400, "aaaaaaa": 150, "aaaaaaaa": 60, "aaaaaaaaa": 3, "aaaab": 900, "z" * 40: 3, "z" * 39 + "y": 9}
    for _ in range(60):
        base = "".join(draw.choices(letters, k=draw.randint(5, 9)))
        for _ in range(8):
            at = draw.randrange(len(base) + 1)
            word = base[:at] + draw.choice(["", *letters]) + base[at + draw.randrange(2) :]
            if len(word) >= 5:
                words[word] = draw.choice([3, 3, 6, 12, 100])
    got = spelling_groups(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_groups(words), key=str)


def test_words_of_odd_texts(spark):
    rows = [(i, "Straße ÀÉ naïve Naïve receive×d o'clock don’t x1y2 recieve", "n") for i in range(5)]
    rows += [(None, "Receive receive", "n"), (900, None, "n"), (901, "", "n"), (902, "receive " * 20000, "n"), rows[0]]
    words = letter_runs(spark.createDataFrame(rows, "doc_id long, text string, word string")).withColumnRenamed("run", "word")
    assert {r.word: r.n for r in word_counts(words).collect()} == {"straße": 6, "naïve": 12, "receive×d": 6, "clock": 6, "recieve": 6, "receive": 20002}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling_groups(word_counts(letter_runs(docs).withColumnRenamed("run", "word"))).count() == 0
