"""Tests that PII detection matches reference regexes and that quasi-identifiers are redacted."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from farelake.llm import sanitisation
from farelake.operators import sizing
from tests.llm import texts


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(digits):
    return (
        sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(digits[::-1])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 13 < len(extract_digits(m)) < 20 and passes_luhn(extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(extract_digits(m)) <= 15),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


# All addresses, numbers and names below are synthetic test data.
FRAGMENTS = [
    *("a.b@c.example", "_x@y.z", "@"),
    *("10.0.0.255", "10.0.0.256", "0001.2.3.4", "99999999999.1.1.1"),
    *(
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (555) 010-0100",
        "+12 345",
        "+",
    ),
    *(" ", " ", ".", "-", "\n", "😀", "é", "7", "word"),
]
LONG_TEXT = "7" * 100_000 + " " + "a" * 100_000 + " 😀 far@away.example"


def corpus():
    rng = random.Random(3)
    return [
        *((100 + n, "".join(rng.choices(FRAGMENTS, k=12))) for n in range(150)),
        *((300 + n, f"write to the {texts.generate_text(rng, 9)}") for n in range(300)),
        (1, "write to Quillon the Falconer at q@mail.example. QUILLON!"),
        (2, "the falconer quillon, write to Q@mail.example"),
        (3, "the Falconer has no address"),
        (4, None),
        (5, ""),
        (6, LONG_TEXT),
        (None, "the 192.0.2.1"),
        (None, "the 192.0.2.1"),
    ]


@pytest.fixture(scope="module")
def sanitised(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sizing, "BROADCAST_LIMIT_BYTES", -1)
        docs = texts.with_conflicting_columns(texts.documents(spark, corpus()))
        return sanitisation.sanitise(docs).collect()


def get_doc_texts(rows, doc_id):
    return [row.text for row in rows if row.doc_id == doc_id]


def test_identifier_spans_match_reference_regexes(sanitised):
    actual = {
        row.doc_id: [s for s in row.spans if s.kind in REFERENCE_RULES]
        for row in sanitised
    }
    assert actual.pop(6) == [("email", len(LONG_TEXT) - 16, len(LONG_TEXT))]
    assert actual == {
        doc_id: find_reference_spans(text) for doc_id, text in corpus() if doc_id != 6
    }


def test_terms_are_removed_or_generalised_by_disclosure_risk(sanitised):
    # "at" is generalised because it appears in no other document.
    assert get_doc_texts(sanitised, 1) == [
        "write to [REMOVED] the [REMOVED] [WORD] [EMAIL]. [REMOVED]!"
    ]


def test_redacts_distant_terms_and_terms_of_single_occurrence_entities(spark):
    # The names, addresses and card number are synthetic test data.
    body = "and so on " * 30
    rows = [(n, f"Marwick {body}m@mail.example") for n in (1, 2)]
    rows += [(n, "Quillon, born 1984, card 4111 1111 1111 1111") for n in (3, 4)]
    rows += [(5, "Tessaly and t@mail.example")]
    rows += [(10 + n, "born 1984, card and so on") for n in range(200)]
    result = sanitisation.sanitise(texts.documents(spark, rows)).collect()
    assert get_doc_texts(result, 1) == [f"[REMOVED] {body}[EMAIL]"]
    assert get_doc_texts(result, 3) == ["[REMOVED], born 1984, card [CARD]"]
    assert get_doc_texts(result, 5) == ["[NAME] and [EMAIL]"]


def test_terms_shared_with_unrelated_documents_are_only_generalised(spark):
    rows = [(n, "Falconer 1984 lives at f@mail.example") for n in range(2)]
    rows += [(10 + n, "falconer 1984 lives" if n < 3 else "at") for n in range(200)]
    result = sanitisation.sanitise(texts.documents(spark, rows)).collect()
    assert get_doc_texts(result, 0) == ["[NAME] [NUMBER] [WORD] at [EMAIL]"]


def test_text_without_identifiers_is_unchanged(sanitised):
    clean_texts = {
        doc_id: text
        for doc_id, text in corpus()
        if doc_id != 6 and not find_reference_spans(text)
    }
    assert {3, 4, 5} < clean_texts.keys()
    assert {row.doc_id: row.text for row in sanitised if not row.spans} == clean_texts


def test_handles_edge_case_rows(sanitised):
    assert get_doc_texts(sanitised, None) == ["the [IP]", "the [IP]"]
    assert get_doc_texts(sanitised, 6) == ["[NUMBER] [WORD] 😀 [EMAIL]"]
    assert len(sanitised) == len(corpus()) and texts.preserves_conflicting_columns(
        sanitised
    )


def test_empty_input_returns_no_rows(spark):
    assert sanitisation.sanitise(texts.documents(spark, [])).collect() == []


def test_report_contains_identifier_counts_and_digests(spark, samples):
    report = sanitisation.run_personal_data_spans(
        spark, str(samples / "sf0.01")
    ).collect()
    docs = pq.read_table(samples / "sf0.01" / "documents.parquet").to_pylist()
    expected = {doc["doc_id"]: find_reference_spans(doc["text"]) for doc in docs}
    assert len(report) == len(docs)
    for row in report:
        expected_spans = [":".join(map(str, span)) for span in expected[row.doc_id]]
        assert row[1:5] == tuple(
            sum(s.startswith(kind) for s in expected_spans) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(",")) and bool(
            expected_spans
        ) == bool(row.spans)
    assert any("removed" in row.spans for row in report)
