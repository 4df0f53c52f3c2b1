"""Tests for rule-based and model-based URL filtering. All URLs are fictional."""

from millrace.llm.queries import URL_RULES
from millrace.llm.url_filter import apply_rules, classify_urls, train_url_model
from tests.llm.support import words
from tests.support import make_df, collect_sorted_rows

LABELLED_URL_SCHEMA = "url string, verdict string"


def test_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.COM/en/1?x=/de/#top": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://wwww.example.com/en/": (
            "wwww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
        "x://É.net/fr/a://b.com/\nc": (
            "É.net",
            "/fr/a://b.com/\nc",
            "net/fr/",
            "block",
        ),
        "http://a.net/fr": ("a.net", "/fr", None, None),
        "example.com/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(
        make_df(spark, "url string", [(url,) for url in expected]), URL_RULES
    )
    assert {url: tuple(rest) for url, *rest in result_df.collect()} == expected


def test_model_learns_hosts_and_paths_and_rules_take_precedence(spark):
    def make_examples(seed: int) -> list[tuple[str, str]]:
        templates = [
            ("casino{}.org/a/{}", "block"),
            ("{}.org/bonus/{}", "block"),
            ("{}.org/library/{}", "allow"),
        ]
        names = words(seed, 60)
        return [
            ("http://" + template.format(*pair), verdict)
            for template, verdict in templates
            for pair in zip(names, names[1:])
        ]

    model = train_url_model(
        make_df(
            spark,
            LABELLED_URL_SCHEMA,
            [*make_examples(1), (None, None), ("x", "maybe")],
        ),
        buckets=1 << 12,
    )
    held_out = [
        *make_examples(2),
        ("http://casino.com/bonus/1", "allow"),
        ("http://a.org/" + "library/" * 20_000, "allow"),
    ]
    pages_df = make_df(
        spark,
        "url string, truth string, features int, host int",
        [(*row, 7, 7) for row in held_out * 2],
    )
    actual = collect_sorted_rows(
        classify_urls(pages_df, URL_RULES, model), "truth", "verdict", "features"
    )
    assert actual == sorted((label, label, 7) for _, label in held_out * 2)


def test_classifies_with_empty_or_single_class_training_data(spark):
    pages_df = make_df(spark, "url string", [("http://a.org/",), (None,)])
    for train_rows, verdict in [([], "allow"), ([("http://b.org/", "block")], "block")]:
        model = train_url_model(
            make_df(spark, LABELLED_URL_SCHEMA, train_rows), buckets=64
        )
        assert (
            collect_sorted_rows(classify_urls(pages_df, [], model), "verdict")
            == [(verdict,)] * 2
        )
