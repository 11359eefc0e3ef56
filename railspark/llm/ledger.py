"""Quality rules as a ledger: every rule is evaluated once per document and leaves one bit.

The ledger holds the measurements and a bitmask of failed rules. A policy names the rules that count, so a new
policy, or the question what a single rule costs, needs only the masks and not the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.llm.text import WORD, bind, words

# Rules in bit order; append new ones at the end, since stored masks keep their meaning by position.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 25 * n_words",
}

BASE_RULES = ("few_words", "repeated_words")

# Versions of the policy; old ones stay, so that earlier decisions can be repeated.
POLICIES = {
    1: BASE_RULES,
    2: (*BASE_RULES, "many_symbols", "repeated_lines", "short_words", "long_words"),
}


def _repeat_words(tokens: Column) -> Column:
    """Words inside a window of three words that occurs at least twice in the text, the first occurrence included.

    Windows are compared by 64-bit hash: sorted by hash, a repeated window stands next to its equal.
    """
    def windows(hashes: Column) -> Column:
        def window(i: Column) -> Column:
            return F.struct(
                F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("hash"), i.alias("at")
            )

        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(hashes) - 3), window))

    def repeated(ordered: Column) -> Column:
        def has_equal(x: Column, i: Column) -> Column:
            same = [F.get(ordered, i + step)["hash"].eqNullSafe(x["hash"]) for step in (-1, 1)]
            return same[0] | same[1]

        return F.sort_array(F.transform(F.filter(ordered, has_equal), lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        fresh = F.transform(starts, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - x, F.lit(3))))
        return F.aggregate(fresh, F.lit(0), lambda total, x: total + x)

    counted = bind(
        F.transform(tokens, lambda w: F.xxhash64(w)), lambda hashes: bind(windows(hashes), lambda o: bind(repeated(o), covered))
    )
    return F.when(F.size(tokens) < 3, F.lit(0)).otherwise(counted)


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the measurements of each text; every one is 0 for a NULL or empty text."""
    text = F.coalesce("text", F.lit(""))
    of_words = bind(
        words(text),
        lambda w: F.struct(
            F.size(w).alias("n_words"), F.length(F.concat_ws("", w)).alias("word_chars"), _repeat_words(w).alias("n_repeat_words")
        ),
    )
    of_lines = bind(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        lambda lines: F.struct(
            F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines")
        ),
    )
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>]"))
    parts = docs.select("doc_id", of_words.alias("w"), of_lines.alias("l"), symbols.alias("n_symbols"))
    return parts.select(
        "doc_id",
        *[
            F.col(c).cast("long").alias(c.split(".")[-1])
            for c in ("w.n_words", "w.word_chars", "n_symbols", "l.n_lines", "l.n_dup_lines", "w.n_repeat_words")
        ],
    )


def mask_of(rules: Sequence[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the measurements and ``failed``, the bits of the rules it fails.

    Takes doc_id and text; other columns are ignored. Repeated rows each get their row.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs).withColumn("failed", failed.cast("long"))


def apply_policy(rows: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """The ledger with base_failed and kept, as the policy of that version decides."""
    def fails(rules: Sequence[str]) -> Column:
        return F.col("failed").bitwiseAND(F.lit(mask_of(rules))) != 0

    return rows.withColumns({"base_failed": fails(BASE_RULES), "kept": ~(fails(BASE_RULES) | fails(POLICIES[version]))})


def ablation(rows: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that only this rule removes.

    Counts the distinct masks first, of which there are few, and then looks at single bits.
    """
    masks = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask_of(POLICIES[version]))).alias("mask")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask_of([r])).alias("bit")) for r in POLICIES[version]])
    return (
        masks.select("mask", "count", F.explode(rules).alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("mask").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("mask") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only"),
        )
    )
