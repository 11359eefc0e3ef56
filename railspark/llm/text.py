"""Text expressions and storage helpers shared by the corpus operators.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.session import at_most, new_output_dir

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
# Bits that stand for a set of ids, a power of two: at most 8 MB, however many ids there are.
ID_BITS = 1 << 26
BATCH_ROWS = 1000


def in_small_batches(docs: DataFrame) -> DataFrame:
    """The documents, for Python workers to read ``BATCH_ROWS`` at a time.

    Spark's usual batch of 10,000 rows is meant for narrow rows. Of whole texts it takes tens of megabytes, held
    several times over in every task.
    """
    at_most(docs.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return docs


def words(text: Column) -> Column:
    """The words of a text, in order; a NULL text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def n_words(text: Column) -> Column:
    """Number of words, 0 for a NULL text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the cluster's shared folder and read it back.

    Cuts the lineage: later steps, and retries after a lost executor, read the files instead of computing
    the table again.
    """
    path = f"{new_output_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_by_id(docs: DataFrame, ids: DataFrame, id_bits: int = ID_BITS) -> tuple[DataFrame, DataFrame]:
    """The documents that may be among ``ids`` (a table with doc_id), and those that surely are not.

    The ids set bits in a table of fixed size, which is broadcast whatever the number of ids. Only the first part
    needs a join to tell it apart exactly, so the texts of all other documents are never shuffled.
    """
    place = F.xxhash64(F.col("doc_id").cast("long")).bitwiseAND(F.lit(id_bits - 1))
    bit = "shiftleft(1L, cast(_place & 63 as int))"
    marks = ids.select(place.alias("_place")).groupBy(F.shiftright("_place", 6).alias("_slot")).agg(F.expr(f"bit_or({bit})").alias("_bits"))
    marks = stored(marks, "id-bits")
    rows = docs.select(F.struct("*").alias("_row"), place.alias("_place")).withColumn("_slot", F.shiftright("_place", 6))
    marked = rows.join(F.broadcast(marks), "_slot", "left").withColumn("_marked", F.expr(f"coalesce(_bits & {bit}, 0L) <> 0"))
    return marked.where("_marked").select("_row.*"), marked.where("not _marked").select("_row.*")


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not among ``dropped`` (a table with doc_id); one with a NULL id stays."""
    dropped = stored(dropped.select("doc_id"), "dropped-ids")
    doubtful, others = split_by_id(docs, dropped)
    return others.unionByName(doubtful.join(dropped, "doc_id", "left_anti").select(*docs.columns))
