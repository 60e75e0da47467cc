"""Detection of personal data in texts with Spark's own functions.

Regular expressions propose spans, checksums and value ranges confirm them, and
words around a span raise its score. All positions count code points.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestline.llm.columns import let

_LOCAL = "A-Za-z0-9._%+-"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _luhn(match: Column) -> Column:
    """16 to 19 digits whose Luhn sum ends in 0."""
    digits = F.split(F.reverse(F.regexp_replace(match, "[^0-9]", "")), "")

    def total(values: Column) -> Column:
        weighted = F.transform(
            values,
            lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
                d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)
            ),
        )
        return F.size(values).between(16, 19) & (
            F.aggregate(weighted, F.lit(0), lambda a, d: a + d) % 10 == 0
        )

    return let(digits, total)


def _mod_97(match: Column) -> Column:
    """An account number that leaves 1 when divided by 97, letters as 10 to 35."""
    plain = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))

    def value(c: Column) -> Column:
        return F.when(c <= "9", F.ascii(c) - 48).otherwise(F.ascii(c) - 55)

    rest = F.aggregate(
        F.split(moved, ""),
        F.lit(0),
        lambda a, c: (a * F.when(c <= "9", 10).otherwise(100) + value(c)) % 97,
    )
    return F.length(plain).between(15, 34) & (rest == 1)


def _digit_count(match: Column) -> Column:
    return F.length(F.regexp_replace(match, "[^0-9]", "")).between(8, 15)


def _octets(match: Column) -> Column:
    return match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` finds leftmost matches in linear time: a run of characters is
    only tried from its start, or from the end of the match before it.
    ``hint`` is a cheap test that a text can hold a match at all. A confirmed
    span scores ``score``, and 0.2 more when a word of ``context`` is near.
    """

    name: str
    pattern: str
    hint: str
    score: float
    context: str
    confirm: object = None


KINDS = (
    Kind(
        "email",
        rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        0.8,
        "mail|contact|write",
    ),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]",
        0.6,
        "ip|host|server|address|login",
        _octets,
    ),
    Kind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        r"[0-9][ -]?[0-9]",
        0.8,
        "card|visa|credit|payment|karte|carte|tarjeta",
        _luhn,
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        0.7,
        "phone|call|mobile|fax|telefon|appel",
        _digit_count,
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        "[A-Z]{2}[0-9]{2}",
        0.8,
        "iban|account|bank|konto|compte|cuenta",
        _mod_97,
    ),
)

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
CONTEXT_CHARS = 40
# Matches that are gone through together; the spans found join the others then.
TOGETHER = 256


def _confirmed(pairs: Column, confirm: Callable[[Column], Column] | None) -> Column:
    """``array<struct<start, end, i>>`` of the matches that hold, in order.

    ``pairs`` holds every match, the ``hit``, with the text since the one before,
    the ``gap``; their lengths add up to the positions.
    """
    none = F.array().cast("array<struct<start:int,end:int,i:int>>")

    def step(state: Column, pair: Column) -> Column:
        first = state["at"] + F.char_length(pair["gap"])
        last = first + F.char_length(pair["hit"])
        holds = (pair["hit"] != "") & (confirm(pair["hit"]) if confirm else F.lit(True))
        span = F.struct(first.alias("start"), last.alias("end"), state["i"].alias("i"))
        found = F.when(holds, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(last.alias("at"), (state["i"] + 1).alias("i"), found.alias("found"))

    def several(state: Column, first: Column) -> Column:
        begin = F.struct(state["at"].alias("at"), first.alias("i"), none.alias("found"))
        return let(
            F.aggregate(F.slice(pairs, first + 1, F.lit(TOGETHER)), begin, step),
            lambda s: F.struct(s["at"].alias("at"), F.concat(state["found"], F.array(s["found"])).alias("found")),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int,i:int>>>").alias("found"))
    firsts = F.sequence(F.lit(0), F.size(pairs) - 1, F.lit(TOGETHER))
    return F.aggregate(firsts, start, several, lambda s: F.flatten(s["found"]))


def _around(pairs: Column, i: Column) -> Column:
    """The text next to match ``i``, from as many neighbours as that may take."""

    def joined(some: Column) -> Column:
        return F.array_join(F.transform(some, lambda p: F.concat(p["gap"], p["hit"])), "")

    n = F.lit(CONTEXT_CHARS)
    before = joined(F.slice(pairs, F.greatest(i - n, F.lit(0)) + 1, F.least(i, n)))
    after = joined(F.slice(pairs, i + 2, n))
    return F.concat_ws(" ", F.right(F.concat(before, F.get(pairs, i)["gap"]), n), F.left(after, n))


def spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, each with its score.

    The time grows in proportion to the text, however many matches it has.
    """

    def scored(pairs: Column) -> Column:
        def span(m: Column) -> Column:
            near = _around(pairs, m["i"]).rlike(rf"(?i)\b(?:{kind.context})")
            return F.struct(
                F.lit(kind.name).alias("kind"),
                m["start"].alias("start"),
                m["end"].alias("end"),
                (F.lit(kind.score) + F.when(near, 0.2).otherwise(0.0)).alias("score"),
            )

        return F.transform(_confirmed(pairs, kind.confirm), span)

    def paired(hits: Column) -> Column:
        gaps = F.split(text, kind.pattern, -1)
        return F.transform(
            gaps, lambda gap, i: F.struct(gap.alias("gap"), F.coalesce(F.get(hits, i), F.lit("")).alias("hit"))
        )

    pairs = let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), paired)
    return F.when(text.rlike(kind.hint), let(pairs, scored)).otherwise(F.array()).cast(SPANS)


def find_personal_data(docs: DataFrame, min_score: float = 0.5, text: str = "text") -> DataFrame:
    """Add ``spans``: personal data in each text, by kind and then by start.

    Spans of one kind never overlap; spans of different kinds may. A null or
    empty text has none. Rows are independent, and an existing column ``spans``
    is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = F.concat(*[spans_of(whole, kind) for kind in KINDS])
    return docs.withColumn("spans", F.filter(found, lambda s: s["score"] >= min_score))
