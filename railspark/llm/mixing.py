"""Mixing of sources to target weights by capped water-filling.

Every source gets its share of the words by weight, but never more than a number of repetitions of itself; what a
capped source can't take is dealt to the others by weight, until no source is above its cap. The documents of a
source are then repeated as often as fits whole, and a seeded selection of them once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.llm.text import n_words, stored

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SLICES = 4096
SEED = 17

_ROWS_BEFORE = (Window.unboundedPreceding, -1)


def fill(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to a table with one row per source: (source_key, source_size).

    Weights go round in the order of source_key. Sorted by how soon they reach their cap, the capped sources
    come first, and the level of the others follows from what is left: the fixed point of sharing out again.
    """
    by_key = Window.orderBy("source_key")
    by_cap = Window.orderBy("full_at", "source_key")
    everything = Window.partitionBy()
    position = (F.row_number().over(by_key) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), position + 1)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = (F.col("total") - F.coalesce(F.sum("cap").over(by_cap.rowsBetween(*_ROWS_BEFORE)), F.lit(0.0))) / F.sum(
        "weight"
    ).over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        sizes.withColumns({"weight": weight, "cap": cap, "total": F.sum("source_size").over(everything)})
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn(
            "level",
            F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_key", "level"))).over(everything)["level"],
        )
        .select(
            "source_key",
            "source_size",
            F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"),
        )
    )


def mix(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = SEED
) -> DataFrame:
    """The documents with size, source_size, target and taken: the words the mix takes of each, repeats counted.

    Takes doc_id, text and source. Sizes are in words, 0 for a NULL text; a NULL source is a source of its own,
    the last in order. After the whole repetitions a source's documents are taken once more in a seeded order
    until its target is reached; of the last one only the words that are still missing are taken. The order
    follows from doc_id and seed alone, so reruns agree; rows with the same id and size are interchangeable.
    Columns of ``docs`` that have the name of a result column are replaced.

    Only the slice of a source in which its target is reached is put in order; all others are taken alike.
    """
    docs = docs.drop("size", "source_size", "target", "taken", "source_key")
    key = F.coalesce(F.concat(F.lit("0"), F.col("source")), F.lit("1"))
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = docs.withColumns({"size": n_words(F.col("text")), "source_key": key, "_order": order}).withColumn(
        "_slice", F.pmod("_order", F.lit(SLICES))
    )
    slices = sized.groupBy("source_key", "_slice").agg(F.sum("size").alias("slice_size"))
    targets = fill(slices.groupBy("source_key").agg(F.sum("slice_size").alias("source_size")), weights, max_epochs)
    goal = F.round("target").cast("long")
    whole = F.coalesce(F.floor(goal / F.col("source_size")), F.lit(0)).cast("long")
    earlier = Window.partitionBy("source_key").orderBy("_slice").rowsBetween(*_ROWS_BEFORE)
    left = goal - whole * F.col("source_size") - F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))
    reached = slices.join(targets, "source_key").select(
        "source_key", "source_size", "target", whole.alias("_whole"), F.when(left > 0, F.struct("_slice", left.alias("left"))).alias("_last")
    )
    # One row per source: the last slice that the mix takes from once more, and how many words of it.
    plan = reached.groupBy("source_key", "source_size", "target", "_whole").agg(F.max("_last").alias("_last"))
    rows = sized.join(stored(plan, "mixing-plan"), "source_key")
    in_order = F.coalesce(F.col("_slice") == F.col("_last._slice"), F.lit(False))
    alike = F.when(F.col("_slice") < F.col("_last._slice"), F.col("size")).otherwise(0)
    within = Window.partitionBy("source_key").orderBy("_order", "doc_id", "size").rowsBetween(*_ROWS_BEFORE)
    still = F.col("_last.left") - F.coalesce(F.sum("size").over(within), F.lit(0))
    more = F.greatest(F.lit(0), F.least(F.col("size"), still))
    parts = [rows.where(~in_order).withColumn("_more", alike), rows.where(in_order).withColumn("_more", more)]
    taken = (F.col("_whole") * F.col("size") + F.col("_more")).cast("long")
    return parts[0].unionByName(parts[1]).withColumn("taken", taken).drop("source_key", "_slice", "_order", "_whole", "_last", "_more")


def _first_words(text: Column, count: Column) -> Column:
    """The beginning of a text up to its count-th word, white space as it was."""
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return F.concat_ws("", F.slice(pieces, 1, count.cast("int")))


def repeat_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it, in the columns of ``docs``.

    A document that is taken in part appears with its first words. Documents without words are left out.
    """
    mixed = mix(docs.select("doc_id", "text", "source", F.struct("*").alias("_row")), **options).where("taken > 0")
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    rows = mixed.select("_row", "size", "taken", F.explode(F.sequence(F.lit(1), copies)).alias("_copy"))
    part = F.col("taken") - (F.col("_copy") - 1) * F.col("size")
    text = F.when(part < F.col("size"), _first_words(F.col("_row.text"), part)).otherwise(F.col("_row.text"))
    return rows.select(*[text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])
