"""Detect and mask personally identifiable information (PII).

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checks confirm
them, and context words adjust their scores. Four high-confidence base patterns are reported
regardless of score. Other matches, such as a bare 15-digit number, must reach the minimum score
after context adjustment, and are dropped if they overlap an accepted span. Words inside a base
span, such as an email domain, do not count as context for neighbouring spans.

Texts are scanned in full, in linear time. Null and empty texts have no spans. Rows are processed
independently, so duplicates are preserved and empty input produces empty output. Extra columns
do not affect detection, regardless of name.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupcast.llm.workers import prepare_tasks

PII_KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")
BASE_PII_KINDS = PII_KINDS[:4]

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.3
MIN_SCORE = 0.5

# Positive context words raise the score for their PII kind; negative ones lower it for any kind.
POSITIVE_CONTEXT_WORDS = {
    "email": {"contact", "correo", "courriel", "email", "kontakt", "mail"},
    "ip": {"address", "client", "host", "ip", "login", "server"},
    "card": {
        "amex",
        "card",
        "carte",
        "credit",
        "debit",
        "karte",
        "kreditkarte",
        "tarjeta",
        "visa",
    },
    "phone": {
        "call",
        "cell",
        "fax",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "teléfono",
        "téléphone",
    },
    "iban": {"account", "bank", "compte", "cuenta", "iban", "konto", "transfer"},
    "national_id": {"security", "social", "ssn", "taxpayer"},
    "secret": {"access", "credentials", "key", "login", "password", "secret", "token"},
}
NEGATIVE_CONTEXT_WORDS = {
    "dummy",
    "example",
    "invoice",
    "isbn",
    "order",
    "sample",
    "serial",
    "version",
}

SPANS_TYPE = (
    "array<struct<kind: string, start: long, end: long, score: double, base: boolean>>"
)


class Span(NamedTuple):
    """A detected PII span. `start` and `end` are code point offsets; `end` is exclusive."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


def detect_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return `doc_id` and `spans` per document, with spans in `PII_KINDS` order, then by start."""
    prepare_tasks(docs.sparkSession)
    field_types = (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_())
    span_type = pa.struct(zip(Span._fields, field_types))

    @F.arrow_udf(SPANS_TYPE)
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text.as_py() or "", min_score) for text in texts],
            pa.list_(span_type),
        )

    return docs.select("doc_id", find_spans_udf("text").alias("spans"))


def mask_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as [EMAIL], preserving nulls.

    Overlapping spans are merged and use the first span's placeholder.
    """
    prepare_tasks(docs.sparkSession)

    def mask(text: str) -> str:
        parts, end = [], 0
        for span in sorted(find_spans(text, min_score), key=lambda span: span.start):
            if span.start >= end:
                parts += [text[end : span.start], f"[{span.kind.upper()}]"]
            end = max(end, span.end)
        return "".join([*parts, text[end:]])

    @F.arrow_udf("string")
    def mask_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and mask(text) for text in texts.to_pylist()], pa.string()
        )

    return docs.withColumn("text", mask_udf("text"))


def find_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    has_digits = any(digit in text for digit in "0123456789")
    valid_matches = [
        (recogniser, start, end)
        for recogniser in RECOGNISERS
        if has_digits or not recogniser.needs_digits
        for start, end in recogniser.propose(text)
        if recogniser.confirm(text[start:end])
    ]
    context = _blank_spans(
        text,
        [(start, end) for recogniser, start, end in valid_matches if recogniser.base],
    )
    spans, covered = [], bytearray(len(text))
    for recogniser, start, end in valid_matches:
        score = recogniser.score_among(_get_context_words(context, start, end))
        if recogniser.base or (score >= min_score and covered.find(1, start, end) < 0):
            spans.append(Span(recogniser.kind, start, end, score, recogniser.base))
            covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: (PII_KINDS.index(span.kind), span.start))


def _blank_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """Replace the given spans of `text` with spaces. Spans may overlap."""
    parts, cursor = [], 0
    for start, end in sorted(spans):
        parts += [text[cursor:start], " " * (end - max(start, cursor))]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


_WORD_PATTERN = re.compile(r"(?<![^\W\d_])[^\W\d_]+")


def _get_context_words(text: str, start: int, end: int) -> set[str]:
    """Return the words that start near a span, kept whole so "hotel" does not match "tel"."""
    before = _WORD_PATTERN.findall(text, max(0, start - CONTEXT_CHARACTERS), start)
    following = _WORD_PATTERN.finditer(text, end, end + 2 * CONTEXT_CHARACTERS)
    after = [word[0] for word in following if word.start() < end + CONTEXT_CHARACTERS]
    return {word.lower() for word in before + after}


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _make_card_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda match: min_digits <= len(
        _extract_digits(match)
    ) <= max_digits and passes_luhn(_extract_digits(match))


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


def _is_ipv4(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(match: str) -> bool:
    try:
        ipaddress.IPv6Address(match)
    except ValueError:
        return False
    return True


def _is_valid_ssn(social_security_number: str) -> bool:
    area, group, serial = map(int, social_security_number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(secret: str) -> bool:
    return len(set(secret)) >= 6 and not (secret.isalpha() or secret.isdigit())


def _make_regex_matcher(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Build a matcher that yields the span of each match, or of its capture group if it has one."""
    compiled = re.compile(pattern, re.ASCII)
    return lambda text: (
        match.span(compiled.groups) for match in compiled.finditer(text)
    )


_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, locating the domain first to avoid a match attempt at every letter."""
    cursor = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start()


_IBAN_PATTERN = re.compile(
    r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b", re.ASCII
)


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield each match with and without trailing letters, which may be the next word (e.g. BIC)."""
    for match in _IBAN_PATTERN.finditer(text):
        yield match.span()
        yield match.start(), match.start() + len(
            match[0].rstrip(string.ascii_uppercase + " ")
        )


@dataclass(frozen=True)
class Recogniser:
    kind: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    base: bool = False
    needs_digits: bool = True

    def score_among(self, words: set[str]) -> float:
        polarity = bool(words & POSITIVE_CONTEXT_WORDS[self.kind]) - bool(
            words & NEGATIVE_CONTEXT_WORDS
        )
        return round(min(1.0, max(0.0, self.score + CONTEXT_WEIGHT * polarity)), 2)


# Patterns match one character before any lookbehind, which lets the regex engine skip ahead to
# that character. Base patterns are listed first so that they take precedence on overlap.
RECOGNISERS = (
    Recogniser("email", _find_emails, bool, 0.9, base=True, needs_digits=False),
    Recogniser(
        "ip",
        _make_regex_matcher(r"\d(?<!\d\d)\d*+(?:\.\d++){3}"),
        _is_ipv4,
        0.6,
        base=True,
    ),
    Recogniser(
        "card",
        _make_regex_matcher(r"\d(?:[ -]?\d)++"),
        _make_card_validator(16, 19),
        0.8,
        base=True,
    ),
    Recogniser(
        "phone", _make_regex_matcher(r"\+\d[ ().\d-]+\d"), _is_phone, 0.7, base=True
    ),
    Recogniser("iban", _find_ibans, passes_mod_97, 0.85),
    Recogniser(
        "ip",
        _make_regex_matcher(
            r"[23Ff](?<![\w:].)[\dA-Fa-f]{3}(?:::?[\dA-Fa-f]{1,4}){1,7}+(?!:?\w)"
        ),
        _is_ipv6,
        0.6,
    ),
    # Fallbacks: the base patterns consume a trailing number, such as an expiry date, and then fail.
    Recogniser(
        "card",
        _make_regex_matcher(r"\d(?<!\w.)\d{3}(?:[ -]?\d{4}){3}\b"),
        _make_card_validator(16, 16),
        0.35,
    ),
    Recogniser(
        "phone",
        _make_regex_matcher(r"\+\d{1,3} ?\(?\d{2,4}\)?[ -]\d{3,4}[ -]\d{4}\b"),
        bool,
        0.6,
    ),
    Recogniser(
        "card",
        _make_regex_matcher(r"\d(?:[ -]?\d)++"),
        _make_card_validator(13, 15),
        0.35,
    ),
    Recogniser(
        "national_id",
        _make_regex_matcher(r"\d(?<![\w-].)\d\d-\d\d-\d{4}(?![\w-])"),
        _is_valid_ssn,
        0.4,
    ),
    Recogniser(
        "phone",
        _make_regex_matcher(r"[(\d](?<![\w+].)\d[ ()./\d-]+\d"),
        _is_phone,
        0.25,
    ),
    Recogniser(
        "secret",
        _make_regex_matcher(r"AKIA[A-Z\d]{16}\b"),
        bool,
        0.9,
        needs_digits=False,
    ),
    Recogniser(
        "secret",
        _make_regex_matcher(
            r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*+-----END [A-Z ]{1,31}-----"
        ),
        bool,
        0.9,
        needs_digits=False,
    ),
    Recogniser(
        "secret",
        _make_regex_matcher(
            r"[=:](?i:(?<=password.)|(?<=secret.)|(?<=token.)|(?<=key.)"
            r"|(?<=password .)|(?<=secret .)|(?<=token .)|(?<=key .)) ?[\"']?([\w+/-]{8,})"
        ),
        _looks_random,
        0.4,
    ),
)
