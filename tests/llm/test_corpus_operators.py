"""Corpus operators against brute force, round trips and held-out texts, on small rows made up here."""

from __future__ import annotations

import collections
import os
import pickle
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierflow.llm import bpe, chat, exact, mixing, near, repeats, secrets, tokenfile, toxicity, vectors

WORDS = [f"w{i}" for i in range(400)]


def sentence(seed: int, n: int = 120) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, odd characters, empty texts, NULLs in every column and a repeated row."""
    base = sentence(1)
    texts = [base, base.upper(), base.replace(base.split()[60], "other", 1), sentence(2), "", None, "É é", "é É", "a" * 900]
    texts += ["<|endoftext|> it's  two\n\n lines <|endoftext|>", base + " " + sentence(3, 5)]
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(texts)]
    rows += [(None, sentence(4), "s1", "clash"), rows[3]]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, document string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.filter("false")


def test_tokens_equal_the_library_and_decode_to_the_text(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = docs.select("text", bpe.encode("text").alias("ids")).withColumn("back", bpe.decode("ids")).collect()
    for row in rows:
        assert row["ids"] == library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["back"] == (row["text"] or "")


def test_token_table_gives_back_ids_in_order(spark, docs, nothing, tmp_path):
    known = docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    tokenfile.write_tokens(known, str(tmp_path / "t"), end_id=2)
    want = {r["doc_id"]: [*r["ids"], 2] for r in known.select("doc_id", bpe.encode("text").alias("ids")).collect()}
    start = 0
    for row in tokenfile.read_tokens(spark, str(tmp_path / "t")).orderBy("doc_id").collect():
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, want[row["doc_id"]])
        start += row["n_tokens"]
    tokenfile.write_tokens(nothing, str(tmp_path / "none"), end_id=2)
    assert tokenfile.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_token_writer_takes_the_character_table_as_given_and_equals_the_library(monkeypatch):
    definition, runs = bpe.read_definition(None), pickle.dumps(bpe.character_runs())

    def made_again():
        raise AssertionError("each worker would need seconds for it")

    monkeypatch.setattr(tokenfile, "character_runs", made_again)
    encoder = tokenfile._library_encoder(definition, runs)
    texts = [sentence(5), "", "<|endoftext|>", "it's  two\n\n lines</s> É 漢字 12", "a" * 900 + " \u2003b"]
    raw = [t.encode() for t in texts]
    ids, ends = encoder.encode(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    library = Tokenizer.from_str(definition)
    for text, first, end in zip(texts, ends[:-1], ends[1:], strict=True):
        assert ids[first:end].tolist() == library.encode(text, add_special_tokens=False).ids


def test_planes_round_trip_over_several_blocks():
    ids = np.random.default_rng(1).integers(0, 2**32, tokenfile.BLOCK_IDS + 5, dtype=np.uint32)
    assert (tokenfile.unshuffle_planes(tokenfile.shuffle_planes(ids)) == ids).all()


def test_exact_copies_ignore_case_of_ascii_only(docs, nothing):
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact.exact_copies(docs).collect()}
    assert found[0] == (1, 2, False) and found[1] == (1, 2, True)
    assert found[4] == (5, 2, False)  # empty and NULL
    assert found[6][1] == found[7][1] == 1
    assert found[3] == (3, 2, True)  # a row given twice
    assert exact.drop_exact_copies(docs).columns == docs.columns
    assert exact.drop_exact_copies(docs).count() == 10
    assert exact.exact_copies(nothing).count() == 0


def test_other_columns_keep_their_values_whatever_their_names(docs):
    names = ["document", "found", "copies", "copy", "undecided", "digest", "place", "sketch", "made"]
    given = docs.drop("document").select("*", *[F.concat(F.lit(f"{n} "), F.col("doc_id")).alias(n.upper()) for n in names])
    weights = mixing.cycled_weights(given, "source", (1,))
    for made in (exact.drop_exact_copies(given), near.drop_near_copies(given), repeats.find_repeats(given), mixing.take_mix(given, weights)):
        rows = made.filter("doc_id IS NOT NULL").collect()
        assert rows and made.columns[: len(given.columns)] == given.columns
        assert all(row[n.upper()] == f"{n} {row['doc_id']}" for row in rows for n in names)


def test_near_copies_equal_brute_force(docs, nothing):
    rows = near.near_copies(docs.filter("doc_id IS NOT NULL"), percent=80).collect()

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {r["doc_id"]: shingles(r["text"]) for r in docs.filter("doc_id IS NOT NULL").collect()}
    linked = {a: min(b for b in sets if a == b or len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) > 0) for a in sets}
    assert {r["doc_id"]: r["component_id"] for r in rows} == {a: linked[linked[a]] for a in sets}
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {a: len(s) for a, s in sets.items()}
    assert near.near_copies(nothing).count() == 0


def test_near_copies_of_many_originals_with_one_template(spark):
    random, template, texts = np.random.default_rng(5), sentence(5, 352).split(), []
    for original in range(15):
        words = template + [f"o{original}x{k}" for k in range(48)]
        texts.append(words)
        for copy in range(40):
            edited = list(words)
            for k in random.choice(400, 5, replace=False):
                edited[k] = f"c{copy}x{k}"
            texts.append(edited)
    names = {}
    has = np.zeros((len(texts), 400 * len(texts)), np.float32)
    for i, w in enumerate(texts):
        has[i, [names.setdefault(tuple(w[k : k + 5]), len(names)) for k in range(len(w) - 4)]] = 1
    shared, sizes = has @ has.T, has.sum(1)
    linked = 100 * shared >= 85 * (sizes[:, None] + sizes - shared)
    want = np.arange(len(texts))
    for _ in texts:
        want = np.where(linked, want, len(texts)).min(1)
    assert len(set(want.tolist())) >= 15
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near.near_copies(docs, percent=85).collect()} == dict(enumerate(want.tolist()))


@pytest.mark.parametrize("collection", [20_000, 0])
def test_repeated_spans_equal_brute_force(spark, collection):
    base = sentence(9, 400)
    texts = ["a" * 900, "ab" * 450, base, "x" + base[300:700], "y" + base[300:699], None, "", "é" * 250, base[500:1200] + "|" + base[500:1200]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = repeats.repeated_spans(docs, collection=collection).select("document.id", repeats.merged("found").alias("s"))
    got = {r["id"]: [tuple(x) for x in r["s"]] for r in spans.collect()}
    raw = [(t or "").encode() for t in texts]
    seen = collections.Counter(b[i : i + 400] for b in raw for i in range(len(b) - 399))
    for i, b in enumerate(raw):
        gone = np.zeros(len(b) + 2, bool)
        for k in range(len(b) - 399):
            if seen[b[k : k + 400]] > 1:
                gone[k + 1 : k + 401] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        assert got.get(i, []) == list(zip(edges[::2], edges[1::2], strict=True))


def test_mix_meets_targets_and_reruns_agree(spark):
    rows = [(i, sentence(i, 1 + i % 40), "abc"[i % 7 % 3] if i % 11 else None) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = mixing.cycled_weights(docs, "source", (3, 1, 2))
    mixed = [r.asDict() for r in mixing.mix_sources(docs, weights).join(docs.select("doc_id", "source"), "doc_id").collect()]
    assert len(mixed) == 900 and all(0 <= r["copies"] <= 2 for r in mixed)
    for source in ("a", "b", "c", None):
        own = [r for r in mixed if r["source"] == source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= 40
    again = {r["doc_id"]: r["copies"] for r in mixing.mix_sources(docs, weights).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in mixed}


def test_mix_takes_odd_rows(docs, nothing):
    assert mixing.mix_sources(docs, mixing.cycled_weights(docs, "source", (1,))).count() == docs.count()
    assert mixing.take_mix(nothing, mixing.cycled_weights(nothing, "source", (1,))).count() == 0


def test_secrets_by_form_and_by_entropy(spark):
    # All of these keys are made up for the test.
    key = "q7Zp2LxV9bTn4RkW8sYd3HfG"
    texts = [f"é password = hunter2hunter2 {key}", "AKIA" + "Z9" * 6, "0f" * 16, "a-long-identifier_made-of-words", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {r["id"]: r["s"] for r in secrets.find_secrets(rows).select("id", secrets.joined(F.col("secrets")).alias("s")).collect()}
    assert found[0] == f"assign:2:27,entropy_base64:28:{28 + len(key)}"
    assert (found[1], found[2]) == ("access:0:16", "hex:0:32")
    assert found[3] == found[4] == found[5] == ""


def test_entropy_finds_random_keys_and_leaves_identifiers(spark):
    # Keys are drawn at random for the test; the last texts are ordinary identifiers.
    random, keys = np.random.default_rng(3), []
    for alphabet in ("0123456789abcdef", string.ascii_letters + string.digits):
        keys += [(f"{len(alphabet)}:{n}", "".join(random.choice(list(alphabet), n))) for n in (20, 24, 31) for _ in range(400)]
    names = "getHTTPResponseCode2xxHandler test_user_login_v2_success_case sha256_of_the_whole_file x86_64-unknown-linux-gnu"
    names += " customer_id_2024_backup_v2 com/example/app2/UserServiceImpl my-app-7d-retention-policy OAuth2AuthorizationServer"
    rows = spark.createDataFrame(keys + [("name", n) for n in names.split()], "kind string, text string")
    found = secrets.find_secrets(rows).groupBy("kind").agg(F.avg((F.size("secrets") > 0).cast("int")).alias("share"))
    shares = {r["kind"]: r["share"] for r in found.collect()}
    assert shares.pop("name") == 0
    # One in thirty keys of 20 letters and digits has no digit, as plain words do.
    assert min(shares.values()) >= 0.93


def test_chat_reads_back_control_strings_and_checks_order(spark):
    # Turns made up for the test; most texts look like marks of the template.
    texts = ["</s>[INST] ok [/INST]", r"[\INST] <\\s> \ ", "", None, "[ROLE]x[TEXT]"]
    turns = [(1, k, role, text) for k, (role, text) in enumerate(zip(["user", "assistant", "tool[TEXT]", None, "user"], texts))]
    turns += [(2, 0, "user", "a"), (2, 1, "assistant", "b")]
    made = chat.format_turns(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    read = made.select("*", chat.read_turns(chat.formatted_text(F.col("segments"))).alias("t")).orderBy("conv_id", "position")
    rows = read.collect()
    assert [(r["t"]["role"], r["t"]["text"]) for r in rows] == [(t[2] or "", t[3] or "") for t in turns]
    assert [r["in_order"] for r in rows] == [True, True, False, False, False, True, True]
    with pytest.raises(ValueError):
        chat.Template(name_opens="[[")


def test_toxicity_learns_words_and_scores_empty_texts(spark):
    rows = [(sentence(i, 30) + (" vile" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, label int"))
    new = [(sentence(1000 + i, 30) + (" Vile, x" if i % 2 else ""), i % 2) for i in range(100)] + [("", 0), (None, 0)]
    scored = spark.createDataFrame(new, "text string, label int").select("label", toxicity.score("text", model).alias("p"))
    assert all((r["p"] >= 0.3) == bool(r["label"]) for r in scored.collect())


def test_neighbours_equal_brute_force(spark):
    points = np.random.default_rng(3).normal(size=(600, 8)).astype(np.float32)
    points[1:40] = points[0]  # one very common vector
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(600, None), (601, [0.0] * 8), (602, [float("nan")] * 8), (603, [None] * 8), (604, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = collections.defaultdict(list)
    for r in vectors.nearest_neighbours(table, table.filter("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    assert sorted(found) == list(range(0, 600, 20))
    hits = 0
    for q, got in found.items():
        away = np.sqrt(((points.astype(float) - points[q]) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(600), away)) if i != q][:10]
        hits += len(set(got) & set(want))
        assert len(got) == 10
    assert hits >= 0.9 * 10 * len(found)
    assert vectors.nearest_neighbours(table.filter("false"), table).count() == 0
