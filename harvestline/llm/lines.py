"""Removal of lines that many documents share, such as menus and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestline.llm.columns import ascii_lower, content_key, keeps_columns
from harvestline.llm.storage import stored

BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """A line without outer blanks and with A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


@keeps_columns
def drop_frequent_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1, text: str = "text"
) -> DataFrame:
    """Drop every line whose key at least ``min_documents`` documents hold.

    Returns the rows of ``docs`` with the remaining lines joined again in
    ``text``, plus ``n_lines`` (before dropping) and ``n_dropped``; columns of
    those names are replaced. Keys shorter than ``min_chars`` are never
    dropped. A null text is one empty line and comes back as the empty text. A
    document is a row, so repeated rows count as often as they occur.

    Only line hashes are shuffled to be counted, once per document and key.
    The texts move once, to meet the positions of their dropped lines.
    """
    source = docs.drop("n_lines", "n_dropped").withColumn(
        text, F.coalesce(F.col(text), F.lit(""))
    )
    names = source.columns
    rows = source.withColumn("_row", content_key(*names))
    lines = F.split(F.col(text), "\n")
    keys = F.transform(lines, line_key)
    hashed = F.transform(
        keys, lambda k: F.when(F.char_length(k) >= min_chars, F.unhex(F.md5(k)))
    )
    per_row = stored(rows.select("_row", hashed.alias("_hashes")), "line_hashes")
    counted = (
        per_row.select(F.explode(F.array_distinct("_hashes")).alias("_hash"))
        .where("_hash IS NOT NULL")
        .groupBy("_hash")
        .count()
        .where(F.col("count") >= min_documents)
        .select("_hash")
    )
    dropped = (
        per_row.select("_row", F.posexplode("_hashes").alias("_pos", "_hash"))
        .where("_hash IS NOT NULL")
        .join(counted, "_hash", "left_semi")
        .groupBy("_row")
        .agg(F.collect_set("_pos").alias("_dropped"))
    )
    kept = F.array_except(F.sequence(F.lit(0), F.col("n_lines").cast("int") - 1), "_dropped")
    return (
        rows.join(dropped, "_row", "left")
        .withColumn("_lines", lines)
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dropped", F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"))
        .withColumn(
            text,
            F.when(F.col("_dropped").isNull(), F.col(text)).otherwise(
                F.array_join(F.transform(kept, lambda i: F.col("_lines")[i]), "\n")
            ),
        )
        .select(*names, "n_lines", "n_dropped")
    )
