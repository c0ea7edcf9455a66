"""Piece encoding against the sentencepiece library, on texts made up here."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as formats

from tierflow.llm import pieces

ODD = ["", None, " ", "   a", "a  ", "\n\n a\tb", "▁▁x", "a▁", "é\U0001f9d1 b\x00c", "<s> </s><unk> <0x0A>", "a" * 3000]
ODD += [" " * 700, "ab" * 500, "你好世界 " * 20]


def scrambled(letters: str, n: int, longest: int) -> list[str]:
    draw = random.Random(4)
    return ["".join(draw.choices(letters, k=draw.randint(1, longest))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model")


def test_ids_spans_and_decoded_text_equal_the_library(spark, library):
    texts = ODD + scrambled(" \n\tabcétheinganion▁漢🎉,.", 500, 60)
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    made = docs.select("text", pieces.encode("text").alias("made"), pieces.round_trip("text").alias("both")).collect()
    assert len(made) == len(texts)
    for row in made:
        text, ids = row["text"] or "", library.encode(row["text"] or "", add_bos=True, add_eos=True)
        assert row["made"]["ids"] == ids
        assert row["both"]["text"] == library.decode(ids)
        for packed, plain in zip(row["both"], row["made"]):
            assert np.frombuffer(packed, "<i4").tolist() == plain
        places = [p.begin for p in library.encode(text, return_type="proto").pieces]
        assert row["made"]["starts"] == [0, *places, len(text.encode())]


def test_decode_takes_any_ids(spark, library):
    lists = [[], None, [1, 2], [0, 300], [229, 3, 400], [259, 259, 500], [13, 13, 198, 172]] + [[i, i + 7] for i in range(0, 31990, 311)]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "i int, ids array<int>")
    for row in rows.select("ids", pieces.decode("ids").alias("text")).collect():
        assert row["text"] == library.decode(row["ids"] or [])


@pytest.mark.parametrize("trimmed", [True, False])
@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_compiled_character_maps_keep_the_alignment(rule, trimmed):
    theirs = sentencepiece.SentencePieceNormalizer(
        rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=trimmed
    )
    own = pieces.Normaliser(formats.ModelProto.FromString(theirs.serialized_model_proto()).normalizer_spec)
    for text in ["", "   ", " A  b ", "x\x07y\tz\r\n"] + scrambled("  　aAé̊ﬁ①㍿ｶﾞ漢🎉Å\t", 500, 30):
        data, source, end = own.apply(text.encode())
        normalised, places = theirs.normalize(text, with_offsets=True)
        assert data.tobytes().decode() == normalised
        starts = [*(s for s, byte in zip(source.tolist(), data.tolist()) if byte & 0xC0 != 0x80), end]
        assert starts == [len(text[:p].encode()) for p in places]


def test_an_empty_table_stays_empty(spark):
    assert spark.createDataFrame([], "text string").select(pieces.encode("text").alias("x")).count() == 0
