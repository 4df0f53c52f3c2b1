"""Tests for PII spans (against reference regexes) and term disclosure risk. All personal data is synthetic."""

import hashlib
import math
import random
import re

import pytest

from millrace.llm import personal_data
from millrace.llm.personal_data import (
    find_personal_data,
    first_letters,
    redact_personal_data,
    term_disclosure,
)
from millrace.llm.queries import personal_data_spans
from millrace.session import BROADCAST_LIMIT_SETTING
from tests.llm.support import TEXT_SCHEMA, random_text, write_corpus
from tests.support import make_df, collect_sorted_rows


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"@.+- (_)\n07aé😀",
    *(
        "a@b.c",
        "x.y@mail.example",
        "1.2.3.4",
        "256.1.1.1",
        "0000000000255.0.0.1",
        "+1 (555) 010-0000",
    ),
    *("4111111111111111", "4111 1111-1111 1112", "00000000000000"),
]


def reference_spans(text: str) -> list[str]:
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_PII_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def test_entity_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(1500)],
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[{"doc_id": n, "text": text} for n, text in enumerate(texts)],
    )
    result = personal_data_spans(spark, corpus_dir).collect()
    assert len(result) == len(texts)
    for row in result:
        expected = reference_spans(texts[row.doc_id] or "")
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_PII_RULES
        )


@pytest.mark.parametrize("broadcast_limit", [0, 1 << 20])
def test_identifying_terms_are_generalised_or_removed(spark, set_conf, broadcast_limit):
    set_conf(BROADCAST_LIMIT_SETTING, broadcast_limit)
    # "Harbourmaster" has a common prefix, so it is safe to generalise; the prefix of "Zyxquist" is unique.
    clean_texts = [f"write to the harvest {random_text(n, 10)}" for n in range(200)] + [
        "Zyxquist alone",
        None,
        "",
    ]
    padding = "the " * 50
    cases = [(text, text) for text in clean_texts]
    original = f"Harbourmaster zyxquist jo@mail.example {padding}Zyxquist."
    redacted = f"har*  [EMAIL] {padding}."
    cases += [
        (f"😀 n{n}x write to {original}", f"😀 n{n}x write to {redacted}")
        for n in range(6)
    ]
    cases += [("Lonely copies 10.0.0.1", "Lonely copies [IP]")] * 5
    cases += [("\ufeffa +1 10.20.30.40 55\ufeff b", "\ufeffa [PHONE]\ufeff b")]
    rows = [(n, *case) for n, case in enumerate(cases)]
    rows += [rows[-1], (None, *cases[-1]), (0, *cases[-2])]
    docs = make_df(spark, f"{TEXT_SCHEMA}, found string", rows)
    result = redact_personal_data(find_personal_data(docs)).collect()
    assert len(result) == len(rows)
    assert [row.text for row in result] == [row.found for row in result]


@pytest.mark.parametrize(
    ("n_near", "gap"), [(0, "the " * 50), (3, "the " * 50), (0, "999.1.1.1 ")]
)
def test_identifying_term_is_redacted_regardless_of_distance_from_entity(
    spark, n_near, gap
):
    clean_texts = [f"{gap}{random_text(n, 5)}" for n in range(200)]
    pii_texts = [
        f"n{n}x 10.0.0.7 {gap if n >= n_near else ''}Zyxquist" for n in range(10)
    ]
    result = redact_personal_data(
        find_personal_data(
            make_df(spark, TEXT_SCHEMA, list(enumerate(clean_texts + pii_texts)))
        )
    )
    redacted_texts = [
        text.replace("10.0.0.7", "[IP]").replace("Zyxquist", "") for text in pii_texts
    ]
    assert collect_sorted_rows(result, "doc_id", "text") == list(
        enumerate(clean_texts + redacted_texts)
    )


def test_long_and_adversarial_texts_are_fully_scanned(spark):
    prefixes = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 150_000,
        "+1" + " " * 300_000,
        "@" + "b." * 100_000,
    ]
    rows = [
        (n, f"{prefix} x jo@mail.example", f"{prefix} x [EMAIL]")
        for n, prefix in enumerate(prefixes)
    ]
    rows += [
        (8, "u@" + "b." * 100_000, "[EMAIL]."),
        (9, "é 10.0.0.1, " * 10_000, "é [IP], " * 10_000),
    ]
    result = redact_personal_data(
        find_personal_data(
            make_df(spark, f"{TEXT_SCHEMA}, expected string", rows), max_disclosure=1
        )
    )
    assert [row.doc_id for row in result.collect() if row.text != row.expected] == []


def test_term_disclosure_matches_reference_formula(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.sample(["ada", "adam", "bo", "cyril", "dora", "eve", "fay"], 3))
        for _ in range(60)
    ]
    keys_by_entity = {entity: rng.sample(range(60), 4 * entity) for entity in (1, 2, 5)}
    term_sets = [
        {form for word in text.split() for form in (word, word[: len(word) // 2] + "*")}
        for text in texts
    ]
    expected = {}
    for entity, keys in keys_by_entity.items():
        for term in set().union(*term_sets):
            cooccurrences = [
                frozenset(term_sets[key]) for key in keys if term in term_sets[key]
            ]
            if len(set(cooccurrences)) >= 3:
                lift = (
                    len(cooccurrences)
                    * 60
                    / (len(keys) * sum(term in doc_terms for doc_terms in term_sets))
                )
                expected[entity, term] = math.log(lift) / math.log(60 / len(keys))
    doc_entities = make_df(
        spark,
        "key int, entity int",
        [(key, entity) for entity, keys in keys_by_entity.items() for key in keys],
    )
    result = term_disclosure(
        make_df(spark, "key int, text string", enumerate(texts)),
        doc_entities,
        3,
        first_letters,
    )
    assert {
        (entity, term): value for entity, term, value in result.collect()
    } == pytest.approx(expected)


def test_repeated_email_list_is_joined_with_terms_once_per_document(spark, monkeypatch):
    entity_row_counts = []

    def term_disclosure_spy(texts, doc_entities, *args):
        entity_row_counts.append(doc_entities.count())
        return term_disclosure(texts, doc_entities, *args)

    monkeypatch.setattr(personal_data, "term_disclosure", term_disclosure_spy)
    email_lists = [
        f"n{n}x Zyxquist " + " ".join(f"user{k}@mail.example" for k in range(500))
        for n in range(3)
    ]
    docs = make_df(
        spark,
        TEXT_SCHEMA,
        enumerate([*email_lists, *[random_text(n, 5) for n in range(100)]]),
    )
    redacted = collect_sorted_rows(
        redact_personal_data(find_personal_data(docs)).where("doc_id < 3"), "text"
    )
    assert redacted == [
        (f"n{n}x " + " [EMAIL]" * 500,) for n in range(3)
    ] and entity_row_counts == [3]
