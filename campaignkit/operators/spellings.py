"""One spelling for every value of a text column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignkit.session import checkpointed

WHITE_SPACE = " \t\n\x0b\f\r"
#: Corrections of one column that may be broadcast; more are joined by a shuffle.
BROADCAST_BYTES = 64 << 20
#: Parts that a value's rows are dealt into for that shuffle.
PARTS = 64


def _trimmed(column: str) -> Column:
    return F.trim(F.col(column), F.lit(WHITE_SPACE))


def corrections(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(column, spelling, standard) for each trimmed value that isn't its group's usual spelling.

    Values that differ in letter case only form a group. Its usual spelling is
    the one of most rows, or the smallest of several such.
    """
    values = rows.select(F.explode(F.array(*(F.struct(F.lit(c).alias("column"), _trimmed(c).alias("spelling")) for c in columns))).alias("v"))
    counts = values.select("v.*").where("spelling IS NOT NULL").groupBy("column", "spelling").agg(F.count(F.lit(1)).alias("rows"))
    groups = counts.groupBy("column", F.lower("spelling").alias("folded")).agg(
        F.min(F.struct(-F.col("rows"), "spelling")).alias("usual"), F.collect_list("spelling").alias("spellings"))
    each = groups.select("column", F.explode("spellings").alias("spelling"), F.col("usual.spelling").alias("standard"))
    return each.where("spelling != standard")


def standardize(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with outer white space removed from ``columns`` and every value in its usual spelling.

    Only values to be corrected are looked up, and they are few: most rows
    already have the usual spelling. Null stays null.
    """
    found = checkpointed(corrections(rows, columns))
    size = F.sum(F.octet_length("spelling") + F.octet_length("standard") + 32)
    sizes = dict(map(tuple, found.groupBy("column").agg(size).collect()))
    result = rows.select(*(_trimmed(c).alias(c) if c in columns else F.col(c) for c in rows.columns))
    for column in sorted(sizes):
        own = found.where(F.col("column") == column).select(F.col("spelling").alias(column), F.col("standard").alias("_standard"))
        if sizes[column] <= BROADCAST_BYTES:
            joined = result.join(F.broadcast(own), column, "left")
        else:
            # Frequent values are dealt out by the rows' other columns, and the corrections go to every part.
            dealt = result.withColumn("_part", F.pmod(F.xxhash64(*(c for c in rows.columns if c != column)), F.lit(PARTS)))
            every = own.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(PARTS - 1).cast("bigint"))))
            joined = dealt.join(every, [column, "_part"], "left")
        result = joined.withColumn(column, F.coalesce("_standard", column)).select(*rows.columns)
    return result
