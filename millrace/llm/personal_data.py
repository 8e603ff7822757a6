"""Detect personal data (PII) using regex matching, validation and context-based scoring.

Everything here is a column expression, so scanning a corpus does not require a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    concat,
    concat_ws,
    conv,
    forall,
    greatest,
    least,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    reverse,
    right,
    split,
    struct,
    transform,
    translate,
    when,
)

from millrace.functions.text import matches_fully
from millrace.llm.corpus import text_or_empty
from millrace.llm.spans import find_matches, sort_spans, let, total

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.35


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    A match of ``pattern`` that passes ``validator`` starts at ``score``. A ``supporting`` word
    within ``CONTEXT_CHARACTERS`` of the match adds ``CONTEXT_WEIGHT``, and an ``opposing`` word
    subtracts it. If ``clues`` is set, every match must contain one of those substrings.
    """

    kind: str
    pattern: str
    score: float
    validator: Callable[[Column], Column] | None = None
    supporting: Sequence[str] = ()
    opposing: Sequence[str] = ()
    clues: Sequence[str] = ()


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def is_card_number(value: Column) -> Column:
    """Check that ``value`` has 12 to 19 digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    def is_valid(digits: Column) -> Column:
        checksum = total(transform(split(reverse(digits), ""), weight_digit))
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), is_valid)


def is_account_number(value: Column) -> Column:
    """Check that ``value`` has a valid IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return (length(rotated) >= 15) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def is_ip_address(value: Column) -> Column:
    """Check that every octet of a dotted-decimal address is at most 255."""
    octet_pattern = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return forall(
        split(value, r"\."), lambda octet: matches_fully(octet, octet_pattern)
    )


def is_phone_number(value: Column) -> Column:
    """Check that ``value`` has 9 to 15 digits, the length of an international phone number."""
    return length(_extract_digits(value)).between(9, 15)


def is_social_security_number(value: Column) -> Column:
    """Check that none of the SSN's area, group and serial numbers is a never-issued value."""
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")


_PHONE_WORDS = ("phone", "telephone", "tel", "mobile", "cell", "call", "fax")
_REFERENCE_NUMBER_WORDS = ("order", "invoice", "tracking", "serial", "isbn")

# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and stack depth bounded on very long runs of letters or digits.
EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    0.9,
    supporting=("email", "mail", "mailto", "contact"),
    clues=("@",),
)
IP_ADDRESS = Recognizer(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    0.8,
    is_ip_address,
    supporting=("ip", "address", "host", "client"),
    opposing=("version", "release", "section"),
)
CARD = Recognizer(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    0.8,
    is_card_number,
    supporting=("card", "credit", "debit", "visa", "mastercard", "amex"),
    opposing=_REFERENCE_NUMBER_WORDS,
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    0.8,
    is_phone_number,
    _PHONE_WORDS,
    clues=("+",),
)
BANK_ACCOUNT = Recognizer(
    "iban",
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    0.9,
    is_account_number,
    supporting=("iban", "account", "bank", "transfer"),
)
# These two patterns are prone to false positives, so by default they need a supporting word nearby.
SOCIAL_SECURITY = Recognizer(
    "ssn",
    r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
    0.3,
    is_social_security_number,
    supporting=("ssn", "social", "security", "taxpayer"),
    opposing=_REFERENCE_NUMBER_WORDS,
    clues=("-",),
)
LOCAL_PHONE = Recognizer(
    "local_phone",
    r"(?<![\w+-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![\w-])",
    0.3,
    supporting=_PHONE_WORDS,
    opposing=_REFERENCE_NUMBER_WORDS,
    clues=("-",),
)

# Core recognizers meet the default ``min_score`` regardless of context.
CORE_RECOGNIZERS = (EMAIL, IP_ADDRESS, CARD, PHONE)
RECOGNIZERS = (*CORE_RECOGNIZERS, BANK_ACCOUNT, SOCIAL_SECURITY, LOCAL_PHONE)


def _has_context_word(match: Column, words: Sequence[str]) -> Column:
    if not words:
        return lit(0)
    window_size = lit(CONTEXT_CHARACTERS)
    context = concat_ws(
        " ", right(match["before"], window_size), left(match["after"], window_size)
    )
    context_words = split(lower(context), r"\P{L}+")
    return arrays_overlap(context_words, lit(list(words))).cast("int")


def _recognize(text: Column, recognizer: Recognizer) -> Column:
    def score_match(match: Column) -> Column:
        net_support = _has_context_word(
            match, recognizer.supporting
        ) - _has_context_word(match, recognizer.opposing)
        score = F.round(recognizer.score + CONTEXT_WEIGHT * net_support, 6)
        return struct(
            lit(recognizer.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            greatest(lit(0.0), least(lit(1.0), score)).alias("score"),
        )

    matches = find_matches(text, recognizer.pattern, recognizer.clues)
    if recognizer.validator:
        matches = F.filter(matches, lambda match: recognizer.validator(match["value"]))
    return transform(matches, score_match)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.4,
) -> DataFrame:
    """Add ``personal_data``, an array of the ``(kind, start, end, score)`` PII spans in each text.

    Offsets are in code points, and scores range from ``min_score`` to 1. Spans are sorted by start,
    then by recognizer order; spans of different kinds may overlap. A match that fails validation
    is dropped, and its text is not searched again for that kind. Null or empty texts have no
    spans, texts are never truncated, and duplicate rows get identical results. Use
    ``spans.redact`` to mask the detected spans.
    """
    spans = concat(
        *(_recognize(text_or_empty(), recognizer) for recognizer in recognizers)
    )
    accepted_spans = F.filter(spans, lambda span: span["score"] >= min_score)
    return docs.withColumn(
        "personal_data", sort_spans(accepted_spans, [r.kind for r in recognizers])
    )
