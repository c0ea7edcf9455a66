"""Spelling variants against a comparison of all words, on words made up here."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F

from tierflow.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    form, out = {}, {}
    for word, n in words.items():
        others = [w for w in words if near(word, w)]
        best = min(others, key=lambda w: (-words[w], w), default=None)
        form[word] = best if others and words[best] >= 10 * n else None
        out[word] = (n, len(others))
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, *out[word], words.get(form[word]))
    return out


def edited(word: str, draw: random.Random) -> str:
    k, letter = draw.randrange(len(word)), draw.choice("abczéÿÀ×")
    return draw.choice([word[:k] + word[k + 1 :], word[:k] + letter + word[k + 1 :], word[:k] + letter + word[k:]])


@pytest.mark.parametrize("filter_bytes", [spelling.FILTER_BYTES, 200])
def test_variants_equal_a_comparison_of_all_words(spark, filter_bytes):
    draw, counts = random.Random(2), collections.Counter({"aaaaaaaa": 3, "aaaaaaa": 40, "x": 9, "seventh": 1})
    for _ in range(60):
        word, n = "".join(draw.choices("abcdefgéü", k=draw.randint(7, 12))), 2500
        while n:
            counts[word] += n
            for _ in range(3):
                counts[edited(word, draw)] += draw.randint(1, 3)
            word, n = edited(word, draw), n // draw.choice([9, 10, 11])
    rows = spark.createDataFrame(list(counts.items()), "word string, n int")
    words = rows.select("word", F.explode(F.sequence(F.lit(1), "n")).alias("n_near"))
    odd = spark.createDataFrame([(None, 1), ("", 1), ("two words here", 1), ("漢字漢字漢字漢字", 1), ("Capitals", 1)] * 2, "word string, n_near int")
    found = spelling.spelling_variants(words.unionByName(odd), filter_bytes=filter_bytes).collect()
    assert len(found) == len({r["word"] for r in found})
    assert {r["word"]: tuple(r[1:]) for r in found} == expected(counts)
    assert max(r["n_near"] for r in found) > 3 and any(r["root"] != r["form"] for r in found if r["form"])


def test_letter_runs_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Señor O'NEILL, ÀB×c 12ab"), (2, None), (3, "")], "id int, text string")
    assert [r["word"] for r in spelling.letter_runs(docs).collect()] == ["señor", "o", "neill", "Àb×c", "ab"]
    assert [r["word"] for r in spelling.letter_runs(docs, least=5).collect()] == ["señor", "neill"]
    assert spelling.spelling_variants(spelling.letter_runs(docs.filter("false"))).count() == 0
