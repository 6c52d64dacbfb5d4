"""PII detection tests: reference regexes for plain identifiers, explicit cases for obfuscated ones. All are synthetic."""

import random
import re
import time

import pytest

from fadeout.llm.personal_data import (
    find_personal_data,
    find_spans,
    redact_personal_data,
)
from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_documents_df,
    random_text,
)


def is_card(text):
    digits = re.sub(r"\D", "", text)[::-1]
    luhn_sum = sum(
        int("0246813579"[int(digit)] if i % 2 else digit)
        for i, digit in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(re.sub(r"\D", "", text)) <= 15,
    ),
}


def test_plain_spans_match_reference_regexes():
    rng, seen_kinds = random.Random(0), set()
    parts = [
        *"@@..+-_ (a😀٣",
        "b.c",
        "0",
        "1.",
        "25.",
        "256",
        "0007.",
        "4111",
        "1111 ",
        " at ",
        " one ",
    ]
    for text in ("".join(rng.choices(rng.sample(parts, 7), k=40)) for _ in range(4000)):
        expected = [
            (kind, *match.span(), False)
            for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        assert [
            span for span in find_spans(text) if not span.disguised
        ] == expected, text
        seen_kinds.update(span[0] for span in expected)
    assert seen_kinds == set(REFERENCE_DETECTORS)


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "jane [at] example [dot] org"),
        ("email", "jane(at)example.org"),
        ("email", "jane dot doe at mail dot example dot org"),
        ("email", "jane AT example.org"),
        ("email", "jane.34 at example.org"),
        ("email", "jane @ example . org"),
        ("email", "jаnе＠exаmple．org"),
        ("email", "ja\u200bne@exam\u00adple.oﬃce"),
        ("ip", "10[.]0[.]0[.]255"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "192.0.two.17"),
        ("ip", "１９２．０．２．１"),
        ("card", "four one one one " + "1111 " * 2 + "One-One-One-One"),
        ("card", "٤" + "١" * 15),
        ("phone", "plus one five five five zero one zero zero one two three"),
        ("phone", "+49 drei null 555 fünf null eins"),
    ],
)
def test_obfuscated_identifier_maps_to_original_offsets(kind, disguised):
    text = f"İ😀 ﬁrst\u200b (at) dot: {disguised}; last"
    assert [
        (span.kind, text[span.start : span.end], span.disguised)
        for span in find_spans(text)
    ] == [(kind, disguised, True)]


@pytest.mark.parametrize(
    "text",
    [
        "Read more at example.org today.",
        "One or two came at nine. Un point, c'est tout.",
        random_text(1, 5000),
    ],
)
def test_prose_has_no_false_positives(text):
    assert find_spans(text) == []


def test_plain_identifier_adjacent_to_prose_is_reported_once():
    assert find_spans("ｘ v1 at jo.e@example.org one 192.0.2.1") == [
        ("email", 8, 24, False),
        ("ip", 29, 38, False),
    ]


def test_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for unit in ("a", "1", "1.", " ", "a@", "a at ", "+1(", "one "):
        find_spans(unit * 50_000)
    assert time.process_time() - start_time < 10


def test_detection_and_redaction_handle_edge_cases(spark):
    long_text = random_text(2, 100_000)
    rows = [
        (1, None),
        (2, ""),
        *[(None, "a [at] b.org, 192.0.2.1@b.org")] * 2,
        (3, long_text + " +1 555 010 0123"),
    ]
    documents_df = make_documents_df(spark, rows)
    results = find_personal_data(documents_df).orderBy("doc_id").collect()
    assert [len(row.spans) for row in results] == [3, 3, 0, 0, 1]
    assert_extra_columns_unchanged(results)
    redacted = [
        row.text
        for row in redact_personal_data(documents_df).orderBy("doc_id").collect()
    ]
    assert redacted == ["<EMAIL>, <EMAIL>"] * 2 + [None, "", long_text + " <PHONE>"]
