"""Exact deduplication by progressive refinement: length, then a hash of the beginning, then a hash of it all.

Texts count as equal when they are identical after all white space is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.llm.text import SPACES, stored, without_ids

PREFIX_CHARS = 64


def signatures(docs: DataFrame) -> DataFrame:
    """One narrow row per document: size, hash of the first characters, digest of the whole, without white space.

    The digests are taken where the text is read, so that no text crosses the network.
    """
    text = F.coalesce("text", F.lit(""))
    body = F.regexp_replace(text, SPACES, "")
    return docs.select(
        "doc_id",
        F.length(text).cast("long").alias("n_points"),
        F.length(body).alias("size"),
        F.xxhash64(F.substring(body, 1, PREFIX_CHARS)).alias("prefix"),
        F.sha2(body, 256).alias("text_sha256"),
    )


def duplicate_groups(rows: DataFrame) -> DataFrame:
    """Groups of at least two equal texts, from ``signatures``: (size, prefix, text_sha256, keep_id, group_size).

    Each step groups only what the step before left with company. The longest original text is kept, then the
    smallest id; every grouping combines within the map tasks first, so one text may make up most of the table.
    """
    sizes = rows.groupBy("size").count().where("count > 1").select("size")
    begins = (
        rows.join(sizes, "size", "left_semi").groupBy("size", "prefix").count().where("count > 1").select("size", "prefix")
    )
    best = F.max(F.struct("n_points", (-F.col("doc_id")).alias("id")))
    return (
        rows.join(begins, ["size", "prefix"], "left_semi")
        .groupBy("size", "prefix", "text_sha256")
        .agg(best.alias("best"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select("size", "prefix", "text_sha256", (-F.col("best.id")).alias("keep_id"), "group_size")
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id (the row of its group that stays), group_size, kept, text_sha256.

    Takes doc_id and text; other columns are ignored. A NULL text equals an empty one. Rows that repeat an id
    with an equal text form one group and are all marked kept when theirs is the id that stays. A NULL id stays
    only where no other row of its group is as long.
    """
    rows = stored(signatures(docs), "text-signatures")
    found = rows.join(duplicate_groups(rows), ["size", "prefix", "text_sha256"], "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, in the columns of ``docs``; one with a NULL id always does."""
    return without_ids(docs, exact_duplicates(docs).where("not kept"))


EXACT_DUPLICATES_SQL = r"""
with texts as (
    select doc_id, length(coalesce(text, '')) as n_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) as text_sha256
    from documents
), ranked as (
    select *, first_value(doc_id) over (partition by text_sha256 order by n_points desc, doc_id) as keep_id,
           count(*) over (partition by text_sha256) as group_size
    from texts
)
select doc_id, keep_id, group_size, doc_id = keep_id as kept, text_sha256 from ranked
"""
