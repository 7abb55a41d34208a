"""Column expressions that detect direct identifiers: emails, IPs, card and phone numbers."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from coursepulse.llm.spans import find_all, let


class Identifier(NamedTuple):
    """A protected entity type. Every ``pattern`` match must contain a character in class ``hint``."""

    kind: str
    pattern: str
    hint: str = r"[\s\S]"
    is_valid: Callable[[Column], Column] = lambda value: lit(True)
    canonical: Callable[[Column], Column] = lower


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _passes_luhn(digits: Column) -> Column:
    weighted_digits = transform(
        split(reverse(digits), ""), lambda digit, i: digit.cast("int") * (i % 2 + 1)
    )
    checksum = aggregate(
        weighted_digits, lit(0), lambda acc, x: acc + x % 10 + (x > 9).cast("int")
    )
    return checksum % 10 == 0


def _is_card(value: Column) -> Column:
    return let(
        _extract_digits(value), lambda d: length(d).between(14, 19) & _passes_luhn(d)
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They stop Java's regex
# engine from retrying inside long alphanumeric runs and from recursing once per repetition.
IDENTIFIERS = (
    Identifier(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "[@]",
    ),
    Identifier(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", "[0-9]", _is_ip_address
    ),
    Identifier("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card, _extract_digits),
    Identifier(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", "[+]", _is_phone, _extract_digits
    ),
)


def named_entities(kind: str, names: Sequence[str]) -> Identifier:
    """Build a case-insensitive, whole-word identifier for names or phrases, such as diagnoses."""
    if not names or not all(names):
        raise ValueError("need at least one name, and no empty one")
    alternation = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
    return Identifier(
        kind, rf"(?iu:(?<![\p{{L}}\p{{N}}])(?:{alternation})(?![\p{{L}}\p{{N}}]))"
    )


def _find_spans(text: Column, rank: int, identifier: Identifier) -> Column:
    valid_matches = F.filter(
        find_all(text, identifier.pattern),
        lambda match: identifier.is_valid(match["value"]),
    )
    spans = transform(
        valid_matches,
        lambda match: struct(
            match["start"].alias("start"),
            lit(rank).alias("rank"),
            match["end"].alias("end"),
            lit(identifier.kind).alias("kind"),
            xxhash64(lit(rank), identifier.canonical(match["value"])).alias("entity"),
        ),
    )
    return when(text.rlike(identifier.hint), spans).otherwise(array())


def find_identifier_spans(
    text: Column, identifiers: Sequence[Identifier] = IDENTIFIERS
) -> Column:
    """Return the ``start``, ``end``, ``kind`` and hashed ``entity`` of each identifier in ``text``.

    ``text`` must be non-null. Each kind yields its leftmost non-overlapping matches; those that fail
    validation are dropped without a retry. Spans of different kinds may overlap. Spans are sorted
    by start offset, then by the ``rank`` of their kind in ``identifiers``.
    """
    spans = concat(*(_find_spans(text, *ranked) for ranked in enumerate(identifiers)))
    hints = "".join(sorted({identifier.hint for identifier in identifiers}))
    return when(text.rlike(f"[{hints}]"), sort_array(spans)).otherwise(array())
