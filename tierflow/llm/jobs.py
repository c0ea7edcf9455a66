"""The corpus operators over whole tables, one compact row per document, query or conversation.

Each function reads the tables it needs below ``tables`` and returns digests of
what the operator made, so that results can be compared without moving texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from . import bpe, chat, exact, middle, mixing, near, pieces, repeats, secrets, tokenfile, toxicity, vectors
from .frames import in_small_batches

#: Closes each document in token files.
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    in_small_batches(spark)
    return spark.read.parquet(f"{tables}/{name}.parquet")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, and digest what can be read back from the formatted text.

    Hashes run over the turns as they come, so a conversation may have any length.
    """
    template = chat.Template()
    formatted = chat.format_turns(turns, template).withColumn("formatted", chat.formatted_text(F.col("segments")))
    rows = formatted.select(
        "conv_id",
        "position",
        chat.read_turns(F.col("formatted"), template).alias("turn"),
        chat.loss_text(F.col("segments"), template).alias("loss"),
        F.length("formatted").alias("chars"),
        "in_order",
    ).select("conv_id", "position", "turn.role", "turn.text", "loss", "chars", "in_order")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            row = [now, n, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars, in_order]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names)

        now, n, types = None, 0, None
        for batch in batches:
            types = [batch.schema.field(0).type, *map(pa.type_for_alias, "int64 str int64 str int64 bool".split())]
            for conv, role, text, loss, length, ordered in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if n == 0 or conv != now:
                    if n:
                        yield result()
                    now, n, chars, loss_chars, in_order = conv, 0, 0, 0, True
                    turns_hash, loss_hash = hashlib.sha256(), hashlib.sha256()
                n += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
                loss_hash.update(loss.encode())
                loss_chars += len(loss)
                chars += length
                in_order &= ordered
        if n:
            yield result()

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
    kinds = [turns.schema["conv_id"].dataType.simpleString(), *"long string long string long boolean".split()]
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "position").drop("position")
    return ordered.mapInArrow(digests, ", ".join(map(" ".join, zip(names, kinds, strict=True))))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """Learn ``toxic`` from labelled documents, those set aside by :func:`held_out` left out."""
    known = labels.filter(F.col("toxic").isNotNull() & ~held_out("doc_id")).select("doc_id", F.col("toxic").alias("label"))
    # The sample has a fixed size, so it may go to every task.
    chosen = F.broadcast(toxicity.sample(known, "doc_id"))
    return toxicity.fit(docs.select("doc_id", "text").join(chosen, "doc_id"))


def held_out(doc_id: str) -> Column:
    """A fixed quarter of the documents, which no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


#: Documents that score as high or higher count as toxic.
TOXIC_FROM = 0.3


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, and whether it was set aside for testing the model."""
    docs = read_table(spark, tables, "documents")
    model = toxicity_model(docs, read_table(spark, tables, "labels"))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity.score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of 150% takes from each document, sources weighing 3, 1 and 2 in turn."""
    docs = read_table(spark, tables, "documents")
    weights = mixing.cycled_weights(docs, "source", (3, 1, 2))
    return mixing.mix_sources(docs, weights, share=1.5, limit=2.0).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in each document: how many of each known form, and where all of them lie."""
    docs = secrets.find_secrets(read_table(spark, tables, "documents").select("doc_id", "text")).drop("text")
    forms = [form.kind for form in secrets.FORMS]
    known = F.filter("secrets", lambda s: s["kind"].isin(forms))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select(
        "doc_id",
        *map(count, forms),
        F.sha2(secrets.joined(known), 256).alias("base_sha256"),
        secrets.joined(F.col("secrets")).alias("spans"),
    )


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays for every text, with the digest of each text."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    digests = docs.select("doc_id", exact.text_digest("text").alias("text_sha256"))
    return exact.exact_copies(docs).join(digests, "doc_id")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What each document loses when passages of 400 bytes that occur elsewhere go."""
    docs = repeats.find_repeats(read_table(spark, tables, "documents").select("doc_id", "text"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(repeats.remaining("text"), 256).alias("kept_sha256"),
        (F.size("repeats") > 0).alias("has_repeats"),
    )


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    table = read_table(spark, tables, "embeddings")
    return vectors.nearest_neighbours(table, table.filter("vec_id % 100 = 0"), k=10)


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Component of each document under links of 85% shared shingles."""
    found = near.near_copies(read_table(spark, tables, "documents"), percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the ids of all documents to a token table, and describe each as read back from it."""
    path = scratch_path(spark, "tokens")
    tokenfile.write_tokens(read_table(spark, tables, "documents"), path, END_OF_DOCUMENT)
    return tokenfile.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's token ids, and of the text that they decode to."""
    made = read_table(spark, tables, "documents").select("doc_id", bpe.round_trip("text").alias("made"))
    listed = F.array_join(F.col("made.ids").cast("array<string>"), ",")
    return made.select(
        "doc_id",
        F.size("made.ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("made.text", 256).alias("decoded_sha256"),
    )


def piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's pieces, of where they start in it, and of the text that they decode to."""
    made = read_table(spark, tables, "documents").select("doc_id", pieces.round_trip("text").alias("made"))
    return made.select(
        "doc_id",
        (F.octet_length("made.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("made.ids", 256).alias("ids_sha256"),
        F.sha2("made.text", 256).alias("decoded_sha256"),
        F.sha2("made.starts", 256).alias("starts_sha256"),
    )


def filled_middles(spark: SparkSession, tables: str) -> DataFrame:
    """How each document was cut and rearranged, with digests of the output and of the text restored from it."""
    docs = middle.fill_in_middle(read_table(spark, tables, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        F.col("example.n_lines").alias("n"),
        "example.form",
        "example.prefix_chars",
        "example.middle_chars",
        F.sha2("example.output", 256).alias("output_sha256"),
        F.sha2(middle.restore("example.output", "example.form"), 256).alias("restored_sha256"),
    )
