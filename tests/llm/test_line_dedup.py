"""Tests for per-site boilerplate line removal."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from millrace.llm.line_dedup import drop_boilerplate_lines
from millrace.llm.queries import line_dedup
from millrace.session import BROADCAST_LIMIT_SETTING
from tests.llm.support import random_text
from tests.support import data_dir, make_df, collect_sorted_rows

PAGE_SCHEMA = "doc_id long, source string, text string, dropped string"


@pytest.mark.parametrize("broadcast_limit", [0, 1 << 20])
def test_drops_lines_above_per_site_frequency_threshold(
    spark, set_conf, broadcast_limit
):
    set_conf(BROADCAST_LIMIT_SETTING, broadcast_limit)
    long_page = [f"row {n}" for n in range(50_000)]
    # The last column holds the expected text; its name deliberately collides with an internal column.
    rows = [
        (1, "a", "menu\nhalf\n\none\n menu\r", "half\n\none"),
        (2, "a", "menu\nhalf\n\ntwo", "half\n\ntwo"),
        (3, "a", "menu", ""),
        (4, "a", None, None),
        (5, "b", "menu\nown\nown\nown", "menu\nown\nown\nown"),
        (6, "b", "", ""),
        (7, "single", "only page", "only page"),
        (8, None, "foot\nx", "x"),
        (8, None, "y\nfoot", "y"),
        (None, None, "z\nfoot\n", "z\n"),
        (9, "c", "twice", ""),
        (9, "c", "twice", ""),
        (10, "long", "\nad\n".join(long_page), "\n".join(long_page)),
        (11, "long", "ad", ""),
    ]
    cleaned = drop_boilerplate_lines(
        make_df(spark, PAGE_SCHEMA, rows), max_ratio=0.5, min_pages=2
    ).collect()
    assert len(cleaned) == len(rows)
    assert all(row.text == row.dropped for row in cleaned)
    counts = {row.doc_id: (row.n_lines, row.n_dropped) for row in cleaned}
    assert (counts[1], counts[4], counts[6], counts[10]) == (
        (5, 2),
        (0, 0),
        (1, 0),
        (99_999, 49_999),
    )


@pytest.mark.parametrize(
    ("count_copies", "left_of_copies"), [(True, ""), (False, "title\nstory")]
)
def test_duplicated_article_keeps_text_when_duplicates_count_once(
    spark, count_copies, left_of_copies
):
    rows = [(n, "a", "menu\ntitle\nstory", left_of_copies) for n in range(20)]
    rows += [(n, "a", f"menu\npage {n}", f"page {n}") for n in range(20, 30)]
    rows += [(30, "a", None, None), (31, None, "", "")]
    cleaned = drop_boilerplate_lines(
        make_df(spark, PAGE_SCHEMA, rows), count_copies=count_copies
    ).collect()
    assert sorted((row.doc_id, row.text) for row in cleaned) == [
        (row[0], row[3]) for row in rows
    ]


def test_removes_template_but_keeps_near_duplicate_article_text(spark):
    article = [random_text(n, 50) for n in range(6)]
    template = random_text(99, 30)
    near_duplicates = [
        "\n".join(line + f" edit{n}" * (n % 6 == i) for i, line in enumerate(article))
        for n in range(200)
    ]
    rows = [
        (n, "a", f"{template}\n{text}", text) for n, text in enumerate(near_duplicates)
    ]
    rows += [
        (n, "a", f"{template}\nthis is page {n} of ours", f"this is page {n} of ours")
        for n in range(200, 210)
    ]
    rows += [
        (n, "a", f"{template}\n{random_text(n, 10)}", random_text(n, 10))
        for n in range(210, 230)
    ]
    cleaned = drop_boilerplate_lines(
        make_df(spark, PAGE_SCHEMA, rows), count_copies=False
    )
    assert collect_sorted_rows(cleaned, "doc_id", "text") == [
        (row[0], row[3]) for row in rows
    ]


def test_line_dedup_query_matches_python_reference(spark):
    docs = pq.read_table(f"{data_dir('sf0.01')}/documents.parquet").to_pylist()
    page_counts = Counter(doc["source"] for doc in docs)
    lines_per_doc = [
        {(doc["source"], line.strip(" \t\r")) for line in doc["text"].split("\n")}
        for doc in docs
    ]
    line_counts = Counter(line for lines in lines_per_doc for line in lines)
    boilerplate = {
        (site, line)
        for (site, line), n in line_counts.items()
        if line and n >= 5 and n / page_counts[site] > 0.02
    }

    def strip_boilerplate(doc: dict) -> str:
        lines = doc["text"].split("\n")
        return "\n".join(
            line
            for line in lines
            if (doc["source"], line.strip(" \t\r")) not in boilerplate
        )

    expected = sorted((doc["doc_id"], strip_boilerplate(doc)) for doc in docs)
    assert (
        boilerplate
        and collect_sorted_rows(line_dedup(spark, data_dir("sf0.01")), "doc_id", "text")
        == expected
    )
