"""All addresses, credentials, and card, account and phone numbers here are synthetic test data."""

import hashlib
import random
import re

from loanloom.llm import queries
from loanloom.llm.pii import CORE_RECOGNIZERS, detect_pii
from tests.llm.corpus import build_edge_case_rows, load_fixture_rows
from tests.support import data_folder, in_order, get_query_plan, rows


def digits(match):
    return [int(c) for c in match if c.isdigit()]


def is_card(match):
    doubled = (d * (1 + index % 2) for index, d in enumerate(reversed(digits(match))))
    return (
        12 <= len(digits(match)) <= 19
        and sum(sum(divmod(d, 10)) for d in doubled) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(digits(match)) <= 15,
    ),
}
TOKEN_ASSIGNMENT_PATTERN = r'(?i)token = "([0-9a-f]{40})"'


def format_spans(spans):
    return ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_of(row):
    return [(span.kind, span.start, span.end) for span in row.spans]


def scan_for_pii(corpus, *texts):
    return detect_pii(corpus(list(enumerate(texts)))).orderBy("doc_id").collect()


def test_spans_match_reference_on_edge_cases_and_random_text(corpus):
    rng = random.Random(0)
    fragments = [*"a_@.-+ (é😀\n07", "255", "256", "1.2", "a@b.c"]
    fragments += ["4111 1111 1111 1111", "+1 555 0100"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "00000000001.2.3.4 1.2.3.99999999999 1.2.3.4.5.6.7.8",
        "0" * 12,
    ]
    documents = [*build_edge_case_rows(), *enumerate(texts)]
    result_df = detect_pii(corpus(documents), CORE_RECOGNIZERS)
    expected = in_order(
        (doc_id, reference_spans(text or "")) for doc_id, text in documents
    )
    assert (
        in_order((row.doc_id, spans_of(row)) for row in result_df.collect()) == expected
    )
    assert not re.search("Exchange|Python", get_query_plan(result_df))


def test_cards_and_ibans_require_valid_checksums(corpus):
    results = scan_for_pii(
        corpus,
        "4111-1111-1111-1111 and 4111-1111-1111-1112",
        "GB82 WEST 1234 5698 7654 32, GB83WEST12345698765432 or GB82WEST12345698765432",
    )
    assert list(map(spans_of, results)) == [
        [("card", 0, 19)],
        [("iban", 0, 27), ("iban", 55, 77)],
    ]


def test_context_words_adjust_confidence_score(corpus):
    results = scan_for_pii(
        corpus,
        "see 192.0.2.1",
        "the SERVER at 192.0.2.1",
        "version 192.0.2.1",
        "an observer of 192.0.2.1",
        "123-45-6789 is my SSN",
        "ssn" + " far" * 20 + " 123-45-6789",
        "call (202) 555-0100",
        "order by phone: 202-555-0100",
    )
    scores = [[span.score for span in row.spans] for row in results]
    assert scores == [[0.7], [1.0], [0.5], [0.7], [0.6], [], [0.6], []]


def test_detects_ipv6_addresses_but_not_times_or_code(corpus):
    addresses = (
        "2001:db8:0:0:8:800:200c:417A",
        "[2001:db8::1]:443",
        "at 2001:db8::8:1: done",
    )
    negatives = (
        "12:30:45",
        "00:00:5e:00:53:af",
        "abc::def::add",
        "1:2::3::4",
        "1:2:3:4:5:6:7:8:9",
    )
    results = scan_for_pii(corpus, *addresses, *negatives)
    assert [row.redacted for row in results] == [
        "<ipv6>",
        "[<ipv6>]:443",
        "at <ipv6>: done",
        *negatives,
    ]


def test_detects_card_adjacent_to_another_number(corpus):
    redactions = {
        "Visa 4111 1111 1111 1111 12/27": "Visa <adjoined_card> 12/27",
        "card 2 4111111111111111.": "card 2 <adjoined_card>.",
        "card 4111111111111111, 12/27": "card <card>, 12/27",
    }
    negatives = "card 4111111111111112 12/27", "row 2 4111111111111111"
    results = scan_for_pii(corpus, *redactions, *negatives)
    assert [row.redacted for row in results] == [*redactions.values(), *negatives]
    assert [len(row.spans) for row in results] == [1, 1, 1, 0, 0]


def test_credential_detection_requires_context_word(corpus):
    key = "made0up1" * 3
    negatives = (
        f"file {key}",
        f"token commit {key}",
        "token " + "ab" * 15,
        "token " + "7" * 30,
    )
    results = scan_for_pii(corpus, f'API_KEY="{key}"', f"Bearer {key}==", *negatives)
    redactions = 'API_KEY="<credential>"', "Bearer <credential>"
    assert [row.redacted for row in results] == [*redactions, *negatives]


def test_redaction_replaces_overlapping_spans_once(corpus):
    results = scan_for_pii(
        corpus, "\ufeff😀 x@192.0.2.1.example and 192.0.2.7\ufeffé", "clean", None
    )
    assert [row.redacted for row in results] == [
        "\ufeff😀 <email> and <ip>\ufeffé",
        "clean",
        "",
    ]


def test_handles_long_runs_and_many_spans_without_truncation(corpus):
    long_runs, many_spans, long_domain = scan_for_pii(
        corpus,
        "@ +1" + "1" * 300_000 + " " + "a" * 300_000 + " 1-" * 50_000,
        "é a@b.example " * 20_000,
        "x@a" + ".b" * 100_000,
    )
    assert spans_of(long_runs) == []
    assert spans_of(many_spans) == [
        ("email", 14 * i + 2, 14 * i + 13) for i in range(20_000)
    ]
    assert (
        many_spans.redacted == "é <email> " * 20_000
        and long_domain.redacted == "<email>"
    )


def test_empty_input_returns_no_spans(corpus):
    assert scan_for_pii(corpus) == []


def test_personal_data_query_matches_reference(spark):
    expected = []
    for doc_id, text in load_fixture_rows("sf0.01", "doc_id", "text"):
        spans = reference_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        digest = hashlib.sha256(format_spans(spans).encode()).hexdigest()
        spans += [
            ("credential", *match.span(1))
            for match in re.finditer(TOKEN_ASSIGNMENT_PATTERN, text)
        ]
        expected.append((doc_id, *counts, digest, format_spans(spans)))
    assert rows(queries.personal_data(spark, data_folder("sf0.01"))) == in_order(
        expected
    )
