"""Removal of runs of lines that an earlier text has too.

How much a run says counts, not how many lines it has: one long line is enough. A run of any length is covered by
its shortest parts that are large enough, from each of its lines on and up to each of its lines. So only those are
hashed, a few per line, and a line goes when it is in one whose hash occurs at an earlier place. All of it is
expressions over arrays, an aggregate that combines before the shuffle, and a join of narrow rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.llm.text import SPACES, WORD, bind, stored

# Words of the smallest run that is removed. As every line counted has one, no such part has more lines than this.
RUN_WORDS = 3
# Text without spaces between its words counts one for so many bytes.
_WORD_BYTES = 8


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _size(line: Column) -> Column:
    """Words of a line that has one, up to RUN_WORDS."""
    n_bytes = F.octet_length(F.btrim(line, F.lit(" \t\r")))
    size = F.lit(1)
    for n in range(2, RUN_WORDS + 1):
        size = F.when((n_bytes >= n * _WORD_BYTES) | line.rlike(SPACES.join([WORD] * n)), n).otherwise(size)
    return size


def _runs(lines: Column) -> Column:
    """The runs to compare, as (hash, first line, last line), from the hash and size of every line.

    Those are the runs that are large enough, but not without their first line or not without their last. A text
    that is too small as a whole is one run, which equals only other whole texts.
    """
    def run(i: Column, n: int) -> Column:
        part = [F.get(lines, i + k) for k in range(n)]
        size = lambda some: sum((line["size"] for line in some), F.lit(0))
        smallest = (size(part) >= RUN_WORDS) & ((size(part[1:]) < RUN_WORDS) | (size(part[:-1]) < RUN_WORDS))
        return F.when(smallest, F.struct(F.xxhash64(*(line["hash"] for line in part)).alias("lines"), i.alias("nth"), (i + n - 1).alias("last")))

    at = F.sequence(F.lit(0), F.size(lines) - 1)
    runs = F.flatten(F.transform(at, lambda i: F.array(*(run(i, n) for n in range(1, RUN_WORDS + 1)))))
    total = F.aggregate(lines, F.lit(0), lambda size, line: size + line["size"])
    text = F.struct(F.xxhash64(F.lit("text"), lines["hash"]).alias("lines"), F.lit(0).alias("nth"), (F.size(lines) - 1).alias("last"))
    found = F.when(total < RUN_WORDS, F.array(text)).otherwise(F.filter(runs, lambda r: r.isNotNull()))
    return F.when(F.size(lines) > 0, found)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, nth): lines in a run of RUN_WORDS words that begins earlier, in a smaller doc_id or further up.

    Of texts with fewer words the later copies count too. Lines without a word are skipped over and never counted;
    ``nth`` numbers the others from 0.
    """
    full = F.filter(_lines(F.col("text")), lambda line: line.rlike(WORD))
    hashed = F.transform(full, lambda line: F.struct(F.xxhash64(line).alias("hash"), _size(line).alias("size")))
    found = docs.select("doc_id", F.explode(bind(hashed, _runs)).alias("m")).select("doc_id", "m.*")
    found = stored(found, "line-runs")
    place = F.struct("doc_id", "nth")
    first = found.groupBy("lines").agg(F.min(place).alias("first"), F.max(place).alias("final")).where("first <> final")
    later = found.join(first.select("lines", "first"), "lines").where(~place.eqNullSafe(F.col("first")))
    return later.select("doc_id", F.explode(F.sequence("nth", "last")).alias("nth")).distinct()


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, n_lines, n_removed and kept, the text without the lines of ``repeated_lines``.

    Takes doc_id and text. Lines without a word stay. A NULL text gives an empty one. Exact repetitions of a row
    count as one document.
    """
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.collect_list("nth").alias("gone")).withColumnRenamed("doc_id", "_id")

    def without(lines: Column) -> Column:
        """Number the lines that have a word, and leave out those whose number is in ``gone``."""
        full = F.filter(F.transform(lines, lambda x, i: F.when(x.rlike(WORD), i)), lambda i: i.isNotNull())
        removed = bind(full, lambda places: F.transform(F.col("gone"), lambda nth: F.get(places, nth)))
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "text").join(gone, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    return rows.select(
        "doc_id",
        F.size(_lines(text)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("gone").isNull(), text).otherwise(bind(_lines(text), without)).alias("kept"),
    )


def remaining_digests(docs: DataFrame) -> DataFrame:
    """``remove_repeated_lines`` with the SHA-256 of the remaining text in its place."""
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
