"""Secret spans against a plain search, in texts with more matches and longer strings than one block holds."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tierflow.llm import secrets


def plain_spans(text: str) -> list[str]:
    """The same spans by loops over one text."""
    known, found = [], []
    for order, form in enumerate(secrets.FORMS):
        for m in re.finditer(form.pattern, text):
            if len(m.group(form.group)) >= form.least:
                known.append((m.start(), order, m.end(), form.kind))
    for m in re.finditer(secrets.CANDIDATE, text):
        value = m.group()
        if any(re.fullmatch(allowed, value) for allowed in secrets.ALLOWED):
            continue
        order, rule = next((k, c) for k, c in enumerate(secrets.CLASSES) if re.fullmatch(f"[{c.members}]+", value))
        words = len(value) >= secrets.WORDED * len(re.findall(secrets.PIECE, value))
        hits = []
        for i in range(len(value) - secrets.WINDOW + 1):
            counts = Counter(value[i : i + secrets.WINDOW]).values()
            bits = -sum(c / secrets.WINDOW * math.log2(c / secrets.WINDOW) for c in counts)
            if bits >= (rule.worded if words else rule.bits) - 1e-9:
                hits.append(m.start() + i)
        if hits:
            found.append((hits[0], len(secrets.FORMS) + order, hits[-1] + secrets.WINDOW, rule.kind))
    alone = [r for r in found if not any(k[0] < r[2] and r[0] < k[2] for k in known)]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(known + alone)]


def test_many_and_long_secrets_equal_a_plain_search(spark):
    # All keys are made up for the test.
    rng = random.Random(5)
    key = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    hexadecimal, mixed = "0123456789abcdef", "ABCDEFGHIJKabcdefghijk0123456789"
    makers = [
        lambda: key(hexadecimal, 32),
        lambda: key(mixed, 24),
        lambda: "token = " + key(mixed, 9) + "." + key(mixed, 30),
        lambda: "AKIA" + key("ABCDEFGH234567", 16) + key(hexadecimal, 25),
        lambda: "größe",
    ]
    many = " ".join(rng.choice(makers)() for _ in range(900))
    long = "aaaaaaaaaaaaaaaaaaaaaaaa1" * 30 + key(mixed, 700) + "b1" * 300
    texts = [many, long, key(mixed, 20), key(mixed, secrets.STRETCH + secrets.WINDOW), "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = secrets.find_secrets(docs).select("doc_id", secrets.joined(F.col("secrets")).alias("spans")).collect()
    assert {r.doc_id: r.spans for r in spans} == {i: ",".join(plain_spans(t or "")) for i, t in enumerate(texts)}


def test_an_empty_table_has_no_secrets(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert secrets.find_secrets(docs).collect() == []
