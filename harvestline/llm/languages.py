"""Language identification that weighs the text against what surrounds it.

A naive Bayes model over byte trigrams gives the likelihood of a text in each
language. It is combined with the language that the markup declares and with a
prior for the place the text comes from: the suffix of its address, its domain
and its host, each smoothed towards the level above.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestline.config import sized_broadcast
from harvestline.llm.columns import keeps_columns
from harvestline.llm.storage import stored

BUCKETS = 1 << 15
# Trigrams that count as independent evidence: neighbours overlap, and a long
# text should not silence every other source.
EVIDENCE = 40
# Share of the text model that is left to trigrams it has not seen. They then
# score log(UNSEEN), about -3, against random bytes, however large the sample.
UNSEEN = 0.05
# Mean score that a text needs in its best language. Ordinary prose scores above
# 0 and text of unknown letters or signs near -3.
MIN_SCORE = -1.0
# Places that a hash deals texts to when a sample is drawn.
HASHES = 1 << 40


def _trigrams(text: str) -> np.ndarray:
    """Hash buckets of all byte trigrams, A-Z in lower case."""
    data = np.frombuffer(b" " + text.encode().lower() + b" ", np.uint8).astype(np.uint32)
    joined = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    return (joined * np.uint32(0x9E3779B1)) >> np.uint32(17)


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood of each trigram bucket (rows) in each language (columns)."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def score(self, text: str) -> np.ndarray:
        """Mean log-likelihood of the text's trigrams over random bytes."""
        grams = _trigrams(text)
        if not text.strip() or not len(grams):
            return np.zeros(len(self.languages))
        return self.weights[grams].mean(axis=0) + np.log(BUCKETS)


def fit(
    labelled: DataFrame,
    label: str = "lang",
    text: str = "text",
    max_documents: int = 20_000,
    min_documents: int = 5,
) -> TextModel:
    """Fit the text model on at most about ``max_documents`` rows of each label.

    The rows are chosen by a hash of their text, so a label is as well known
    in a large table as in a small one. Labels that fewer than
    ``min_documents`` rows of the whole table have are left out.
    """
    place = F.pmod(F.xxhash64(text), F.lit(HASHES)) / HASHES
    rows = labelled.where(F.col(label).isNotNull() & (F.length(F.trim(text)) > 0)).select(
        F.lower(label).alias("label"), F.col(text).alias("text"), place.alias("place")
    )
    # The first place is always in: a label of few, often repeated texts stays.
    limits = (
        rows.groupBy("label")
        .agg(F.count("*").alias("documents"), F.min("place").alias("first"))
        .where(F.col("documents") >= min_documents)
        .select("label", F.greatest("first", max_documents / F.col("documents")).alias("last"))
    )
    sample = rows.join(F.broadcast(limits), "label").where("place <= last").select("label", "text")

    def count(batches):
        for batch in batches:
            labels = np.array(batch["label"].to_pylist())
            for one in np.unique(labels):
                own = [batch["text"][int(i)].as_py() for i in np.flatnonzero(labels == one)]
                counts = np.bincount(np.concatenate([_trigrams(t) for t in own]), minlength=BUCKETS)
                places = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "label": pa.array([str(one)] * len(places)),
                        "bucket": pa.array(places, pa.int32()),
                        "n": pa.array(counts[places], pa.int64()),
                    }
                )

    found = (
        sample.mapInArrow(count, "label string, bucket int, n long")
        .groupBy("label", "bucket")
        .agg(F.sum("n").alias("n"))
        .groupBy("label")
        .agg(F.collect_list(F.struct("bucket", "n")).alias("counts"))
        .collect()
    )
    tables = {}
    for row in found:
        counts = {c["bucket"]: c["n"] for c in row["counts"]}
        seen = np.zeros(BUCKETS)
        seen[list(counts)] = list(counts.values())
        tables[row["label"]] = np.log((1 - UNSEEN) * seen / seen.sum() + UNSEEN / BUCKETS)
    names = tuple(sorted(tables))
    weights = np.stack([tables[n] for n in names], axis=1) if names else np.empty((BUCKETS, 0))
    return TextModel(names, weights.astype(np.float32))


def text_scores(text: Column, model: TextModel) -> Column:
    """``array<double>`` with the model's score of ``text`` for each language."""

    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.score(t.as_py() or "").tolist() for t in texts], pa.list_(pa.float64())
        )

    return score.asNondeterministic()(text)


def _normalized(weights: Column) -> Column:
    total = F.aggregate(weights, F.lit(0.0), lambda a, x: a + x)
    return F.transform(weights, lambda x: x / total)


def _from_logs(logs: Column) -> Column:
    return _normalized(F.transform(logs, lambda x: F.exp(x - F.array_max(logs))))


def _sums(values: str, count: int) -> Column:
    return F.array(*[F.sum(F.col(values)[i]) for i in range(count)])


def with_place_prior(
    scored: DataFrame, levels: Sequence[str], count: int, strength: float = 10.0
) -> DataFrame:
    """Add ``_prior`` from the languages of other rows at the same place.

    ``levels`` name columns from the widest place to the narrowest. Each level
    counts as ``strength`` rows of evidence for the next. A row does not vouch
    for itself, and a null place adds nothing. The texts are scored once for the
    sums of all levels together, and once more for the rows.
    """
    narrowest = stored(scored.groupBy(*levels).agg(_sums("_by_text", count).alias("_sum")), "places")
    overall = narrowest.agg(_sums("_sum", count).alias("s")).first()["s"]
    total = sum(x or 0 for x in overall)
    base = [((x or 0) + 1) / (total + count) for x in overall]
    rows = scored.withColumn("_prior", F.array(*map(F.lit, base)))
    for i in range(len(levels)):
        keys = list(levels[: i + 1])
        counted = sized_broadcast(
            narrowest.where(F.col(keys[-1]).isNotNull()).groupBy(*keys).agg(_sums("_sum", count).alias("_seen"))
        ).select(*[F.col(k).alias(f"_key{j}") for j, k in enumerate(keys)], "_seen")
        same = [F.col(k).eqNullSafe(F.col(f"_key{j}")) for j, k in enumerate(keys)]
        others = F.zip_with("_seen", "_by_text", lambda n, own: F.greatest(n - own, F.lit(0.0)))
        mixed = F.zip_with(others, "_prior", lambda n, p: n + p * strength)
        rows = (
            rows.join(counted, same, "left")
            .withColumn("_prior", F.when(F.col("_seen").isNull(), F.col("_prior")).otherwise(_normalized(mixed)))
            .drop("_seen", *[f"_key{j}" for j in range(len(keys))])
        )
    return rows


@keeps_columns
def identify(
    docs: DataFrame,
    model: TextModel,
    text: str = "text",
    declared: str | None = None,
    levels: Sequence[str] = (),
    declared_trust: float = 0.9,
) -> DataFrame:
    """Add ``language``, ``probability`` and ``recognized`` to every row.

    ``declared`` names a column such as ``en`` or ``en-GB``, believed with
    ``declared_trust``; ``levels`` are explained in ``with_place_prior``.
    ``recognized`` is false for texts that are empty or resemble none of the
    model's languages; their ``language`` is then only what surrounds them
    suggests. Missing evidence is neutral. Without any language in the model,
    ``language`` is null. Columns of the three names are replaced.
    """
    names = [c for c in docs.columns if c not in ("language", "probability", "recognized")]
    count = len(model.languages)
    if not count:
        return docs.select(
            *names,
            F.lit(None).cast("string").alias("language"),
            F.lit(None).cast("double").alias("probability"),
            F.lit(False).alias("recognized"),
        )
    scored = docs.select(*names, text_scores(F.col(text), model).alias("_scores")).withColumn(
        "_by_text", _from_logs(F.transform("_scores", lambda s: s * EVIDENCE))
    )
    rows = with_place_prior(scored, levels, count)
    known = F.array(*map(F.lit, model.languages))
    posterior = F.zip_with("_by_text", "_prior", lambda a, b: a * b)
    if declared:
        said = F.lower(F.regexp_extract(F.trim(declared), "^[A-Za-z]+", 0))
        posterior = F.when(
            F.array_contains(known, said),
            F.zip_with(
                posterior,
                known,
                lambda p, name: p * F.when(name == said, declared_trust).otherwise((1 - declared_trust) / max(1, count - 1)),
            ),
        ).otherwise(posterior)
    return (
        rows.withColumn("_posterior", _normalized(posterior))
        .withColumn("probability", F.array_max("_posterior"))
        .withColumn("language", F.get(known, F.array_position("_posterior", F.col("probability")).cast("int") - 1))
        .withColumn("recognized", (F.length(F.trim(F.coalesce(text, F.lit("")))) > 0) & (F.array_max("_scores") >= MIN_SCORE))
        .select(*names, "language", "probability", "recognized")
    )


def page_columns(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``text``, ``declared``, ``suffix``, ``domain`` and ``host`` of web pages."""
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[a-z#0-9]+;"
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1))
    return (
        pages.withColumn("text", F.regexp_replace(html, hidden, " "))
        .withColumn("declared", F.regexp_extract(html, r"""(?i)<html[^>]*\blang\s*=\s*["']?([a-z-]+)""", 1))
        .withColumn("host", F.when(F.length(host) > 0, host))
        .withColumn("suffix", F.substring_index("host", ".", -1))
        .withColumn("domain", F.substring_index("host", ".", -2))
    )
