"""Fuzz the JVM-side parsers with thousands of mutated strings and compare them with Python reference parsers."""

import json
import math
import random
import re
from datetime import UTC, datetime
from functools import reduce

from millrace.functions.numbers import parse_number
from millrace.functions.times import parse_time
from millrace.sources.notifications import parse_messages
from tests.odd_tables import make_notification
from tests.support import make_df, collect_sorted_rows


def damaged(originals: list[str], tokens: list[str], count: int = 6_000) -> list[str]:
    """Return distinct mutations of the originals, each with up to two random insertions, replacements or deletions."""
    rng, texts = random.Random(7), set()
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 2)):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(["", *tokens])
                + text[index + rng.randint(0, 1) :]
            )
        texts.add(text)
    return sorted(texts)


def reference_parse_number(text: str) -> float | None:
    if re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(" ")
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def reference_parse_time(text: str) -> datetime | None:
    match = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)", text, re.ASCII)
    try:
        return datetime(*map(int, match.groups()), tzinfo=UTC) if match else None
    except ValueError:
        return None


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def reference_reject_reason(payload: str) -> str | None:
    def get_field(*path: str):
        return reduce(
            lambda node, name: node.get(name) if isinstance(node, dict) else None,
            path,
            message,
        )

    try:
        message = json.loads(
            payload,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=int,
        )
    except ValueError:
        message = None
    operation = get_field("op")
    path = get_field("pc", "m2m:sgn", "sur")
    content_path = ("pc", "m2m:sgn", "nev", "rep", "m2m:cin")
    values = [
        reference_parse_number(str(get_field(*content_path, "con", name)))
        for name in ("C_I_3PM_AVG", "C_KW_TOT_AVG")
    ]
    failures = {
        "not_json": not isinstance(message, dict),
        "no_op": operation is None,
        "other_op": not isinstance(operation, RawJsonNumber) or float(operation) != 5,
        "bad_path": type(path) is not str or sum(map(bool, path.split("/")[3:5])) < 2,
        "bad_time": not re.fullmatch(
            "[0-9]{1,13}", str(get_field(*content_path, "rn"))
        ),
        "bad_value": None in values,
    }
    return next((reason for reason, failed in failures.items() if failed), None)


def test_parse_number_matches_reference(spark):
    texts = damaged(
        ["12.5", "-1e308", " +.5E-3 ", "0", "0.1234567890123456789012"],
        [*"0199.eE+- dfx,\t\n_٣"],
    )
    parsed_df = make_df(spark, "text string", zip(texts)).select(
        "text", parse_number("text")
    )
    assert dict(collect_sorted_rows(parsed_df)) == {
        text: reference_parse_number(text) for text in texts
    }


def test_parse_time_matches_reference(spark):
    texts = damaged(
        ["2024-02-29 23:59:59", "1900-02-28 00:00:00", "1582-10-10 12:30:00"],
        [*"0012369 -:TZ.\n"],
    )
    parsed_df = make_df(spark, "text string", zip(texts)).select(
        "text", parse_time("text")
    )
    assert dict(collect_sorted_rows(parsed_df)) == {
        text: reference_parse_time(text) for text in texts
    }


def test_notification_reject_reasons_match_reference(spark):
    originals = [
        make_notification(),
        make_notification(
            millis=1_710_201_600_000, amps=1.5, kw=-2e-7, extra=[None, True]
        ),
    ]
    payloads = damaged(
        originals, [*"{}[]\",:/\\ \n'05.e-", "null", "NaN", "/**/", "\x00", '"op":4,']
    )
    reasons = dict(
        collect_sorted_rows(
            parse_messages(make_df(spark, "payload string", zip(payloads))),
            "payload",
            "reason",
        )
    )
    assert [
        payload
        for payload in payloads
        if reasons[payload] != reference_reject_reason(payload)
    ] == []
    assert len(set(reasons.values())) == 7
