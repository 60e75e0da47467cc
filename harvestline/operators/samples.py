"""Field sample sheets into the standard vocabulary.

A sample sheet uses its own column names and sample ids. An import renames
columns through an alias table, translates ids into treatment numbers,
scales units, optionally summarises replicates per treatment and date,
and conforms the result to a template sheet before merging it in.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestline.config import sized_broadcast
from harvestline.functions.timeofday import HMS_PATTERN, format_hms, parse_hms_us
from harvestline.operators.lookups import last_wins


def _q(name: str) -> str:
    return f"`{name}`"


def check_unambiguous(df: DataFrame) -> None:
    """Reject tables with two columns differing only in case.

    Spark resolves names case-insensitively, so such a pair cannot be
    addressed by name.
    """
    seen: dict[str, str] = {}
    for c in df.columns:
        k = c.lower()
        if k in seen and seen[k] != c:
            raise ValueError(f"columns {seen[k]!r} and {c!r} differ only in case")
        seen[k] = c


def aliases_resolved(aliases: DataFrame) -> DataFrame:
    """Own column name -> standard name; the last sheet row wins."""
    return last_wins(aliases, ["own_name"], ["standard_name"])


def ids_resolved(ids: DataFrame) -> DataFrame:
    """Own sample id -> treatment number; the last sheet row wins."""
    return last_wins(ids, ["own_id"], ["treatment_number"])


def rename_map(df: DataFrame, resolved_aliases: DataFrame) -> dict[str, str]:
    """Renames that apply to ``df``'s columns (schema-sized, read on the driver).

    Names match exactly; a NULL standard name leaves a column unchanged and
    names are not chained.
    """
    rows = (
        resolved_aliases.where(
            F.col("own_name").isin(*df.columns) & F.col("standard_name").isNotNull()
        )
        .select("own_name", "standard_name")
        .collect()
    )
    exact = {r["own_name"]: r["standard_name"] for r in rows if r["own_name"] in df.columns}
    return exact


def rename_by_mapping(df: DataFrame, resolved_aliases: DataFrame) -> DataFrame:
    """Own column names replaced by standard names; values unchanged."""
    check_unambiguous(df)
    mapping = rename_map(df, resolved_aliases)
    new_names = [mapping.get(c, c) for c in df.columns]
    dupes = {n for n in new_names if new_names.count(n) > 1}
    if dupes:
        raise ValueError(f"renaming gives duplicate columns: {sorted(dupes)}")
    return df.select(*[F.col(_q(c)).alias(n) for c, n in zip(df.columns, new_names)])


def translate_ids(
    df: DataFrame,
    resolved_ids: DataFrame,
    id_column: str = "plot_code",
    target: str = "treatment_number",
) -> DataFrame:
    """Own sample ids translated to treatment numbers by exact match.

    Rows with an unknown or missing id stay, with a NULL treatment. The
    target column replaces any existing one in place.
    """
    ids = sized_broadcast(
        resolved_ids.select(F.col("own_id").alias("_own_id"), F.col("treatment_number").alias("_tn"))
    )
    joined = df.join(ids, F.col(_q(id_column)) == F.col("_own_id"), "left")
    cols = [
        (F.col("_tn").alias(target) if c == target else F.col(_q(c)))
        for c in df.columns
    ]
    if target not in df.columns:
        cols.append(F.col("_tn").alias(target))
    return joined.select(*cols)


def scale_units(df: DataFrame, factors: Mapping[str, float]) -> DataFrame:
    """Listed columns multiplied by their factors; a missing column is an error."""
    missing = [c for c in factors if c not in df.columns]
    if missing:
        raise ValueError(f"cannot scale missing columns: {missing}")
    return df.withColumns({c: F.col(_q(c)) * F.lit(float(f)) for c, f in factors.items()})


def time_of_day_us(text_column: str = "time_of_measurement"):
    """``HH:mm:ss`` text as microseconds since midnight; other text stops the job."""
    t = F.col(_q(text_column))
    return F.when(t.isNull(), F.lit(None).cast("long")).when(
        t.rlike(HMS_PATTERN), parse_hms_us(t)
    ).otherwise(F.raise_error(F.concat(F.lit("not a time of day: "), t)).cast("long"))


def summarize_replicates(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    time_column: str | None = None,
    count_column: str | None = None,
) -> DataFrame:
    """Replicates reduced to one row per ``keys``.

    Rows with a NULL key are dropped. Each measure gets its mean under its
    own name and its sample deviation as ``<name>_stdev`` (NULL under two
    values); ``time_column`` gets its mean time of day as ``HH:mm:ss``;
    ``number_of_samples`` counts the non-null values of ``count_column``.
    """
    kept = df
    for k in keys:
        kept = kept.where(F.col(_q(k)).isNotNull())
    aggs = []
    if time_column is not None:
        us = time_of_day_us(time_column)
        aggs.append(format_hms(F.sum(us) / F.count(us)).alias(time_column))
    for m in measures:
        aggs.append(F.avg(F.col(_q(m))).alias(m))
        aggs.append(F.stddev_samp(F.col(_q(m))).alias(f"{m}_stdev"))
    count_column = count_column or (time_column if time_column else measures[0])
    aggs.append(F.count(F.col(_q(count_column))).alias("number_of_samples"))
    return kept.groupBy(*keys).agg(*aggs)


def unmatched_ids(df: DataFrame, ids: DataFrame, id_column: str = "plot_code") -> DataFrame:
    """Own ids the id table cannot translate, with the rows each leaves untranslated."""
    known = sized_broadcast(ids.select(F.col("own_id").alias(id_column)).distinct())
    present = df.where(F.col(id_column).isNotNull())
    return present.join(known, id_column, "left_anti").groupBy(id_column).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
