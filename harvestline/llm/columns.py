"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z, and nothing else, in lower case."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def content_key(*names: str) -> Column:
    """A 128-bit key of a row's content: equal rows, and only they, share it."""

    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.length(value), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.md5(F.concat(*map(part, names))))


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``operator`` work on tables with columns that begin with ``_``.

    Operators use such names for themselves, so the table's own ones have
    another name in the meantime, also where an argument refers to them.
    """

    @wraps(operator)
    def run(docs: DataFrame, *args: object, **options: object) -> DataFrame:
        aside = {c: f"aside{i}{c}" for i, c in enumerate(docs.columns) if c.startswith("_")}

        def renamed(value: object) -> object:
            if isinstance(value, (list, tuple)):
                return [renamed(v) for v in value]
            return aside.get(value, value) if isinstance(value, str) else value

        found = operator(
            docs.withColumnsRenamed(aside), *map(renamed, args), **{k: renamed(v) for k, v in options.items()}
        )
        return found.withColumnsRenamed({v: k for k, v in aside.items()})

    return run
