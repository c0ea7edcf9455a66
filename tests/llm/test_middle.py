"""Fill-in-the-middle examples against a plain rearrangement, on texts made up here."""

from __future__ import annotations

import hashlib
import re

import pytest

from tierflow.llm import middle

TEXTS = ["", None, "\n", "one line", "a\nb\nc", "é\n漢字\n\n🎉\n", "has a <P> mark\nx", "ends <S\n>\n<", "x\n" * 5000, "a\r\nb", "same\n1", "same\n1"]


def expected(doc_id: int, text: str) -> tuple:
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    one, two, rest = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    if h4 % 100 < 50:
        return len(lines), "spm", len(one), len(two), f"<S>{rest}<P>{one}<M>{two}"
    return len(lines), "psm", len(one), len(two), f"<P>{one}<S>{rest}<M>{two}"


def test_examples_equal_a_plain_rearrangement_and_restore(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "kept", "kept") for i in range(30 * len(TEXTS))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, example string")
    made = middle.fill_in_middle(docs)
    assert set(made.columns) == set(docs.columns)
    found = made.withColumn("back", middle.restore("example.output", "example.form")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row["example"]) == expected(row["doc_id"], row["text"] or "")
        assert (row["back"], row["output"]) == (row["text"] or "", "kept")
    assert {row["example"]["form"] for row in found} == {"plain", "psm", "spm"}


def test_share_of_rearranged_texts_and_odd_ids(spark):
    docs = spark.createDataFrame([(i if i else None, "a\nb\n") for i in range(2000)], "doc_id int, text string")
    forms = [r["example"]["form"] for r in middle.fill_in_middle(docs, percent=30, spm_percent=0).collect()]
    assert set(forms) == {"plain", "psm"} and 0.25 < forms.count("psm") / len(forms) < 0.35
    assert middle.fill_in_middle(docs.filter("false")).count() == 0


@pytest.mark.parametrize("marks", [("<P>", "<P>", "<M>"), ("aa", "b", "c"), ("ab", "bc", "d"), ("", "x", "y"), ("abc", "b", "z")])
def test_marks_that_could_be_mistaken_are_refused(marks):
    with pytest.raises(ValueError):
        middle.Marks(*marks)
