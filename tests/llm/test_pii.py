"""All addresses and numbers here are synthetic, or are published test values for their formats."""

import random
import re
from hashlib import sha256

from tests.llm.corpora import documents, sorted_tuples, read_sample_rows
from tillwatch.llm import queries
from tillwatch.llm.pii import HIGH_CONFIDENCE_RECOGNIZERS, detect_pii, mask_pii


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def brute_force_pii_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RECOGNIZERS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts, *recognizers) -> list[list]:
    detected_df = detect_pii(documents(spark, enumerate(texts)), *recognizers)
    return [
        row.spans for row in sorted(detected_df.select("doc_id", "spans").collect())
    ]


def test_spans_match_reference_regexes_on_random_text(spark):
    fragments = [
        *"a@.-_+ (7\n😀é",
        "b.c",
        "1.2",
        ".256",
        "000000000009",
        "4111 1111 1111 1111",
        "+49 30",
    ]
    fragments += ["x@y.z", "10.0.0.1", "555-0100"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "999.1.1.1.1",
        "4111111111111112",
        "1.2.3.4.5.6.7.8",
    ]
    actual = [
        [span[:3] for span in spans]
        for spans in collect_pii_spans(spark, texts, HIGH_CONFIDENCE_RECOGNIZERS)
    ]
    assert actual == [brute_force_pii_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_RECOGNIZERS)


def test_checksum_validation_and_context_scoring(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.65)],
        "my IBAN: DE89370400440532013000.": [("iban", 1.0)],
        "bank GB83 WEST 1234 5698 7654 32": [],
        "BE68 5390 0754 7034 BIC GKCCBEBB": [("iban", 0.65)],
        "ES9121000418450200051332 100 EUR": [("iban", 0.65)],
        "AT61 1904 3002 3457 3201 BE68 5390 0754 7034": [("iban", 0.65)] * 2,
        "SA03 8000 0000 6080 1016 7519": [("iban", 0.65)],
        "378282246310005": [],
        "Amex 378282246310005": [("short_card", 0.65)],
        "Amex 378282246310006": [],
        "discard 378282246310005": [],
        "078-05-1120 is an SSN": [("ssn", 0.65)],
        "SSN 000-05-1120": [],
        "call (202) 555-0143": [("local_phone", 0.65)],
        "call +1 (202) 555-0143": [("phone", 1.0)],
        "call" + " " * 50 + "202-555-0143": [],
        "version 1.2.3.4": [("ip", 0.55)],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_pii_spans(spark, cases)
    ]
    assert actual == list(cases.values())


def test_masking_handles_edge_cases_long_text_and_empty_input(spark):
    long_text = f"{'7' * 300_000} x {'a' * 300_000}@ {'1.' * 3}x"
    cases = [
        (None, None),
        ("", ""),
        ("é😀 ann@example.org, 10.0.0.1!", "é😀 <EMAIL>, <IP>!"),
        ("é😀 ann@example.org, 10.0.0.1!", "é😀 <EMAIL>, <IP>!"),
        ("1.2.3.4@10.0.0.1.example 4111-1111-1111-1111", "<EMAIL> <CARD>"),
        (f"{long_text} b@{'c.' * 50_000}d", f"{long_text} <EMAIL>"),
        ("ü a@b.c " * 20_000, "ü <EMAIL> " * 20_000),
    ]
    docs_df = documents(spark, [(None, text) for text, _ in cases])
    masked_df = mask_pii(docs_df)
    assert masked_df.columns == docs_df.columns
    assert [row.text for row in masked_df.collect()] == [
        expected for _, expected in cases
    ]
    assert mask_pii(docs_df.limit(0)).collect() == []


def test_sample_documents_match_brute_force(spark, sample_dir):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        spans = brute_force_pii_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RECOGNIZERS
        ]
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    assert sorted_tuples(
        queries.personal_data(spark, sample_dir).collect()
    ) == sorted_tuples(expected)


def test_secret_detection_requires_high_entropy_and_context_keyword(spark):
    # All keys are synthetic test values.
    key = "q7ZtR2mWx9LkB4vNc8HsY3dPf6JgU1aE5oTiK0bX"
    cases = {
        f'API_TOKEN = "{key}"': 'API_TOKEN = "<SECRET>"',
        f"Authorization: Bearer {key[:26]}+/==": "Authorization: Bearer <SECRET>",
        f"The parcel {key} is late.": None,
        'token = "a1a1a1a1a1a1a1a1a1a1a1a1"': None,
        "Key 7: Kraftfahrzeughaftpflichtversicherung": None,
    }
    masked_df = mask_pii(documents(spark, enumerate(cases))).orderBy("doc_id")
    assert [row.text for row in masked_df.collect()] == [
        masked or raw for raw, masked in cases.items()
    ]
