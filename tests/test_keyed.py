"""Keyed logs against a plain dict, over enough commits to join parts several times."""

from __future__ import annotations

import random

from pyspark.sql import types as T

from tierflow.sources import keyed

SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.IntegerType())])


def test_parts_cover_each_commit_once():
    for commit in range(1200):
        covered = [n for size, last in keyed.spans(commit) for n in range(last - size + 1, last + 1)]
        assert covered == list(range(1, commit + 1))
        assert len(keyed.spans(commit)) <= 28


def test_upserts_and_removals_equal_a_dict(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "FAN", 2)
    log, rng = keyed.KeyedLog(str(tmp_path), SCHEMA, "key"), random.Random(5)
    table, states = {}, [{}]

    def write(commit: int, new: dict, gone: list) -> None:
        log.write(spark.createDataFrame(list(new.items()), SCHEMA), commit, spark.createDataFrame([(k,) for k in gone], "key string"))

    for commit in range(1, 10):
        new = {f"k{rng.randrange(12)}": rng.randrange(100) for _ in range(3)}
        gone = [k for k in {f"k{rng.randrange(12)}", "never there"} if k not in new]
        write(commit, new, gone)
        table = {k: v for k, v in (table | new).items() if k not in gone}
        states.append(table)
        assert dict(log.changed(spark, commit).collect()) == new
    assert dict(log.read(spark, 9).collect()) == states[9]
    assert dict(log.read(spark, 6).collect()) == states[6]
    assert log.read(spark, 0).count() == 0
    wanted = spark.createDataFrame([("k1",), ("k2",), ("never there",)], "key string")
    assert dict(log.read(spark, 9, wanted).collect()) == {k: v for k, v in states[9].items() if k in ("k1", "k2")}
    # A commit done again after a stop replaces its own parts.
    write(9, new, gone)
    assert dict(log.read(spark, 9).collect()) == states[9]


def test_only_keys_with_older_rows_are_compared(spark, tmp_path):
    log = keyed.KeyedLog(str(tmp_path), SCHEMA, "key")
    none = spark.createDataFrame([], SCHEMA)
    log.write(spark.createDataFrame([("a", 1), ("b", 1), ("c", 1)], SCHEMA), 1, older=none)
    log.write(spark.createDataFrame([("b", 2), ("d", 2)], SCHEMA), 2, older=log.read(spark, 1).filter("key = 'b'"))
    log.write(none, 3, removed=spark.createDataFrame([("c", None)], SCHEMA), older=none)
    assert {tuple(r) for r in log.read(spark, 3).collect()} == {("a", 1), ("b", 2), ("d", 2)}
    stored = spark.read.parquet(*[log._part(1, c) for c in (1, 2, 3)])
    assert {r.key for r in stored.filter(keyed.REPLACES).collect()} == {"b", "c"}
