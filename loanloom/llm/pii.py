"""PII detection and redaction using only built-in Spark expressions, without a shuffle.

For each PII type, a regex finds candidate spans, a validator such as a checksum confirms them,
and nearby context keywords raise or lower their score.

The patterns use possessive quantifiers and only match from the start of a run of their leading
characters. This does not change the matches, but keeps runtime linear and stack depth constant on
very long runs.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.documents import doc_id, text_or_empty
from loanloom.llm.ranges import array_literal

MIN_SCORE = 0.5
# Context window size in characters. The window stops at adjacent matches of the same pattern.
CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24
SUPPORT_BONUS, DOUBT_PENALTY = 0.3, 0.2

_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type. Matches that fail ``valid`` are dropped, not retried."""

    kind: str
    pattern: str
    score: float
    valid: Callable[[Column], Column] = F.isnotnull
    supporting: tuple[str, ...] = ()
    doubting: tuple[str, ...] = ()
    # Substring present in every match. Texts without it skip the regex search.
    marker: str = ""


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _extract_characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[^ ]"), 0)


def passes_luhn(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""

    def weight_digit(character: Column, index: Column) -> Column:
        value = character.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(
        _extract_characters(F.reverse(_extract_digits(match))), weight_digit
    )
    total = F.aggregate(values, F.lit(0), lambda acc, value: acc + value)
    return F.when(
        F.length(_extract_digits(match)).between(12, 19), total % 10 == 0
    ).otherwise(False)


def passes_mod_97(match: Column) -> Column:
    """Check that an IBAN equals 1 modulo 97 after moving its first four characters to the end."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(match, F.lit(5)), F.substring(match, 1, 4))
    return F.aggregate(_extract_characters(rotated), F.lit(0), update_remainder) == 1


def _has_valid_octets(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_ipv6(match: Column) -> Column:
    """Check for eight groups, or a single ``::`` preceded by at least two groups."""
    return match.rlike(r"^(?:(?:\w+:){7}|(?:\w+:){2,}:(?:\w+:)*)\w+$")


_CARD_NUMBER_PATTERN = (
    r"(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})"
)
_CARD_KEYWORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_KEYWORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "call",
    "fax",
    "telefon",
    "teléfono",
)
_HOST_KEYWORDS = ("ip", "address", "host", "server", "client", "login")
_REFERENCE_NUMBER_KEYWORDS = ("order", "invoice", "serial", "isbn", "tracking")

# These base scores are high enough that context cannot lower them below ``MIN_SCORE``.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        supporting=("email", "mail", "contact", "courriel", "correo"),
        marker="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.7,
        valid=_has_valid_octets,
        supporting=_HOST_KEYWORDS,
        doubting=("version", "release", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        score=0.7,
        valid=passes_luhn,
        supporting=_CARD_KEYWORDS,
        doubting=_REFERENCE_NUMBER_KEYWORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        score=0.7,
        valid=lambda match: F.length(_extract_digits(match)).between(9, 15),
        supporting=_PHONE_KEYWORDS,
        marker="+",
    ),
)

# Types with a base score of 0.3 are prone to false positives and need a supporting keyword nearby.
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?!:?\w)",
        score=0.7,
        valid=_is_ipv6,
        supporting=_HOST_KEYWORDS,
        marker=":",
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        score=0.8,
        valid=passes_mod_97,
        supporting=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=0.3,
        valid=lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        supporting=("ssn", "social security"),
        doubting=_REFERENCE_NUMBER_KEYWORDS,
        marker="-",
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ -])[0-9]{3}-[0-9]{4}(?![0-9])",
        score=0.3,
        supporting=_PHONE_KEYWORDS,
        doubting=_REFERENCE_NUMBER_KEYWORDS,
        marker="-",
    ),
    # The ``card`` pattern consumes adjacent numbers, such as an expiry date, and fails its checksum.
    Recognizer(
        "adjoined_card",
        rf"(?=[0-9])(?<![0-9])(?:(?<=[0-9][ -]){_CARD_NUMBER_PATTERN}(?![0-9])"
        rf"|{_CARD_NUMBER_PATTERN}(?=[ -][0-9]))",
        score=0.3,
        valid=passes_luhn,
        supporting=_CARD_KEYWORDS,
        doubting=_REFERENCE_NUMBER_KEYWORDS,
    ),
    Recognizer(
        "credential",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}",
        score=0.3,
        valid=lambda match: match.rlike("[A-Za-z]"),
        supporting=(
            "token",
            "secret",
            "password",
            "bearer",
            "api key",
            "api_key",
            "access_token",
        ),
        doubting=("commit", "checksum", "digest"),
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id``, ``spans`` and ``redacted`` for each input row, including duplicates.

    Each span has ``kind``, ``start``, ``end`` and a ``score`` of at least ``min_score``. Offsets
    are zero-based code points with exclusive ends. Spans of different types may overlap and are
    sorted by start, then by recognizer order. In ``redacted``, each group of overlapping spans is
    replaced with a tag such as ``<email>``. Null or empty text yields no spans and an empty string.
    Long texts are not truncated. Empty input returns no rows, and other columns are ignored.
    """
    texts_df = docs.select(doc_id(), text_or_empty().alias("text"))
    text = F.col("text")
    scored_spans = F.concat(
        *(
            _find_scored_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    sorted_spans = F.sort_array(
        F.filter(scored_spans, lambda span: span["score"] >= min_score)
    )
    spans_df = texts_df.withColumn(
        "spans", F.transform(sorted_spans, lambda span: span.dropFields("rank"))
    )
    return spans_df.select(
        "doc_id", "spans", _redact_spans(text, F.col("spans")).alias("redacted")
    )


def _find_scored_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a span for every match, with a null score if the match fails validation.

    Spark returns the matches and the gaps between them, so offsets are their cumulative lengths.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            score = _score_match(recognizer, gaps[index], gaps[index + 1])
            return F.struct(
                (end - F.length(matches[index])).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                F.when(recognizer.valid(matches[index]), score).alias("score"),
            )

        segment_lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.transform(_prefix_scan(segment_lengths, operator.add), build_span)

    def convert_to_spans(matches: Column) -> Column:
        match_spans = _bind_once(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.size(matches) > 0, match_spans)

    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    spans = F.when(
        text.contains(recognizer.marker), _bind_once(matches, convert_to_spans)
    )
    return F.coalesce(spans, F.array().cast(_SPANS_TYPE))


def _score_match(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    context = F.right(text_before, F.lit(CONTEXT_BEFORE)), F.left(
        text_after, F.lit(CONTEXT_AFTER)
    )
    score = F.lit(recognizer.score)
    adjustments = (recognizer.supporting, SUPPORT_BONUS), (
        recognizer.doubting,
        -DOUBT_PENALTY,
    )
    for keywords, adjustment in adjustments:
        if keywords:
            keyword_pattern = "|".join(rf"\Q{keyword}\E" for keyword in keywords)
            has_keyword = F.concat_ws(" ", *context).rlike(
                rf"(?iU)\b(?:{keyword_pattern})\b"
            )
            score += F.when(has_keyword, adjustment).otherwise(0.0)
    return F.round(F.least(score, F.lit(1.0)), 6)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags. Fixed-width UTF-32 avoids scanning from the start for each slice."""

    def build_redacted_text(utf32_bytes: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            start = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            tag = F.encode(F.concat(F.lit("<"), span["kind"], F.lit(">")), "UTF-32")
            prefix = F.substring(
                utf32_bytes, 4 * start + 1, 4 * (span["start"] - start)
            )
            return F.when(span["start"] >= start, _decode_utf32(F.concat(prefix, tag)))

        suffix = _decode_utf32(F.substr(utf32_bytes, 4 * F.array_max(max_ends) + 1))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    running_max_ends = _prefix_scan(spans["end"], F.greatest)
    redacted = _bind_once(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: _bind_once(
            running_max_ends, lambda ends: build_redacted_text(utf32_bytes, ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _decode_utf32(utf32_bytes: Column) -> Column:
    """Decode UTF-32, prepending a byte order mark (BOM) to preserve any leading BOM in the text."""
    return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), utf32_bytes), "UTF-32")


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), body)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers in O(log n) passes."""

    def apply_scan_step(acc: Column, step: Column) -> Column:
        def combine_with_previous(value: Column, index: Column) -> Column:
            return combine(value, F.coalesce(F.get(acc, index - step), F.lit(0)))

        return F.when(
            step < F.size(acc), F.transform(acc, combine_with_previous)
        ).otherwise(acc)

    return F.aggregate(
        array_literal([1 << power for power in range(31)], "int"),
        values,
        apply_scan_step,
    )
