"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should enter the mix ``target / source size`` times.
The whole part of that number is certain; the fraction is rounded so that the
source's total hardly moves.  Two documents with open fractions are paired, and
chance moves words from one to the other until one of them is whole.  The open
one goes on to the next pair.  Blocks of documents are settled side by side, and
what each block leaves open meets in a tree, so that at last one document per
source is rounded alone: a source misses its target by less than one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import document_key, settled, uniform, unused

#: Documents, or open rests of blocks, that one step of the tree settles together.
FAN_IN = 64


def word_count(text: str) -> Column:
    """Number of words ``[^\\x20\\x09-\\x0D]+``; NULL has none."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")


def cycled_weights(sources: DataFrame, source: str, weights: tuple[float, ...]) -> DataFrame:
    """A weight for each source: ``weights`` in turn over the sources by code point, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select(source).distinct().select(source, F.get(cycle, place % len(weights)).alias("weight"))


def source_targets(sizes: DataFrame, share: float, limit: float) -> DataFrame:
    """Share ``share`` times all words among sources by weight, none above ``limit`` times its own size.

    What a limited source can't take is shared among the others by weight, until
    none is above.  ``sizes`` has source, source_size and weight.  Sources are
    limited in order of how soon they fill up, so running sums settle it at once.
    """
    room = F.lit(limit) * F.col("source_size")
    everything = Window.partitionBy()
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    ordered = sizes.filter("weight > 0").withColumn("room", room).withColumn("full_at", F.col("room") / F.col("weight"))
    ordered = ordered.withColumn("all_words", F.lit(share) * F.sum("source_size").over(everything))
    limited = ordered.withColumn("limited", left >= F.col("full_at") * rest)
    taken = F.sum(F.when(F.col("limited"), F.col("room")).otherwise(0.0)).over(everything)
    sharing = F.sum(F.when(F.col("limited"), 0.0).otherwise(F.col("weight"))).over(everything)
    shared = (F.col("all_words") - taken) * F.col("weight") / sharing
    return limited.select("source", F.when(F.col("limited"), F.col("room")).otherwise(shared).alias("target"))


def _pair(state: Column, item: Column, seed: int) -> Column:
    """Move words between the open document of ``state`` and ``item`` until one is whole."""
    open_, p, q = state["open"], state["open"]["part"], item["part"]
    ratio = item["size"] / open_["size"]
    up, down = F.least(1 - p, q * ratio), F.least(p, (1 - q) * ratio)
    rises = uniform(open_["document"], item["document"], seed=seed) * (up + down) < down
    p_after = F.when(rises, F.when(q * ratio >= 1 - p, 1.0).otherwise(p + up)).otherwise(
        F.when((1 - q) * ratio >= p, 0.0).otherwise(p - down)
    )
    q_after = F.when(rises, F.when(q * ratio <= 1 - p, 0.0).otherwise(q - up / ratio)).otherwise(
        F.when((1 - q) * ratio <= p, 1.0).otherwise(q + down / ratio)
    )
    entry = lambda x, part: F.struct(x["size"].alias("size"), x["document"].alias("document"), part.alias("part"))
    moved = F.array(F.struct(entry(open_, p_after).alias("a"), entry(item, q_after).alias("b")))
    whole = lambda x: (x["part"] <= 0) | (x["part"] >= 1)
    return F.transform(
        moved,
        lambda m: F.struct(
            F.array_append(state["done"], F.when(whole(m["a"]), m["a"]).otherwise(m["b"])).alias("done"),
            F.when(whole(m["a"]), m["b"]).otherwise(m["a"]).alias("open"),
        ),
    )[0]


def _settle_blocks(items: DataFrame, seed: int) -> DataFrame:
    """Per source and block: the documents that are whole now, and the one left open.

    Long documents come first, so that the one left open at the end is a short one.
    """
    entries = F.sort_array(F.collect_list(F.struct("size", "document", "part")), asc=False)
    blocks = items.groupBy("source", "block").agg(entries.alias("entries"))
    start = F.struct(
        F.slice("entries", 1, 0).alias("done"),
        F.col("entries")[0].alias("open"),
    )
    rest = F.slice("entries", F.lit(2), F.greatest(F.size("entries") - 1, F.lit(0)))
    return blocks.select("source", "block", F.aggregate(rest, start, lambda s, x: _pair(s, x, seed)).alias("state"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    limit: float = 2.0,
    seed: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How often each document enters a mix of ``share`` times all words.

    ``weights`` has the source column and ``weight``; a source without one gets
    nothing.  Returns one row per input row: ``document``, the id column, ``size``
    in words, ``source_size``, ``target`` of its source and ``copies``.  NULL is a
    source like any other.  Documents without words take the whole part of their
    number only.  Runs with one seed agree; an empty table gives an empty result.
    """
    sized = settled(
        docs.select(
            document_key(doc_id, text).alias("document"), F.col(source).alias("source"), word_count(text).alias("size")
        ),
        "document-sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    given = weights.select(F.col(source).alias("given"), "weight")
    sources = settled(
        sources.join(given, F.col("source").eqNullSafe(F.col("given")), "left").select(
            "source", "source_size", "rows", F.coalesce("weight", F.lit(0.0)).alias("weight")
        ),
        "source-sizes",
    )
    targets = source_targets(sources, share, limit).withColumnRenamed("source", "aimed")
    plan = sources.join(targets, F.col("source").eqNullSafe(F.col("aimed")), "left").select(
        F.col("source").alias("planned"), "source_size", "rows", F.coalesce("target", F.lit(0.0)).alias("target")
    )
    plan = settled(plan, "source-targets")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = sized.join(plan, F.col("source").eqNullSafe(F.col("planned"))).withColumn("times", F.least(times, F.lit(limit)))
    blocks = F.ceil(F.col("rows") / FAN_IN).cast("long")
    wanted = wanted.select(
        "document",
        "source",
        "size",
        F.floor("times").alias("certain"),
        (F.col("times") - F.floor("times")).alias("part"),
        F.pmod(F.xxhash64(F.lit(seed), "document"), blocks).alias("block"),
    )
    fractional = (F.col("part") > 0) & (F.col("size") > 0)
    items = wanted.filter(fractional).select("source", "block", "document", "size", "part")
    most = plan.agg(F.max("rows")).first()[0] or 0
    left, done = -(-most // FAN_IN), []
    while True:
        settled_blocks = settled(_settle_blocks(items, seed), "rounded-blocks")
        done.append(settled_blocks.select(F.explode("state.done").alias("x")).select("x.*"))
        items = settled_blocks.select("source", F.floor(F.col("block") / FAN_IN).alias("block"), "state.open.*")
        if left <= 1:
            break
        whole = (F.col("part") <= 0) | (F.col("part") >= 1)
        done.append(items.filter(whole).select("document", "size", "part"))
        items, left = items.filter(~whole), -(-left // FAN_IN)
    last = F.when(uniform("document", seed=seed + 1) < F.col("part"), 1.0).otherwise(0.0)
    rounded = items.select("document", "size", last.alias("part"))
    for part in done:
        rounded = rounded.unionByName(part)
    # Rows given twice are rounded one by one; sharing the sum out again keeps one row for each.
    extra = rounded.groupBy("document").agg(F.sum("part").alias("extra"))
    turn = F.row_number().over(Window.partitionBy("document").orderBy(F.lit(1)))
    return (
        wanted.withColumn("turn", turn)
        .join(extra, "document", "left")
        .join(plan, F.col("source").eqNullSafe(F.col("planned")))
        .select(
            "document",
            F.col("document.id").alias(doc_id),
            "size",
            "source_size",
            "target",
            (F.col("certain") + F.when(F.col("turn") <= F.coalesce("extra", F.lit(0.0)), 1).otherwise(0)).alias("copies"),
        )
    )


def take_mix(docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it, with all its columns, whatever those are called."""
    key, times, copy = (unused(docs, name) for name in ("document", "copies", "copy"))
    mixed = mix_sources(docs, weights, doc_id=doc_id, text=text, **options).withColumnRenamed("document", key)
    copies = mixed.groupBy(key).agg(F.sum("copies").cast("int").alias(times)).filter(F.col(times) > 0)
    keyed = docs.withColumn(key, document_key(doc_id, text)).dropDuplicates([key])
    return keyed.join(copies, key).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*docs.columns)
