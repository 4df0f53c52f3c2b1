"""Remove boilerplate lines that appear on a large fraction of a site's pages, using only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from millrace.llm.frames import (
    checkpoint_for_join,
    build_row_key,
    checkpoint_summary,
    get_unused_column_name,
    join_array_column,
)
from millrace.session import materialize

MAX_RATIO, MIN_PAGES = 0.02, 5

_SHINGLE_WORDS, _SKETCH_SHINGLES = 5, 32
# Pages sharing 8/9 of their shingles have a Jaccard similarity of 0.8. This is set lower to allow for sampling error.
_COPIED_SHINGLE_RATIO = 0.85


def drop_boilerplate_lines(
    docs: DataFrame,
    host_col: str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies: bool = True,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of the pages from the same host.

    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage returns. Only line
    hashes are counted, with partial aggregation before the shuffle, so large hosts and common lines do not cause skew.

    All rows are preserved. ``n_lines`` and ``n_dropped`` are added, replacing any existing columns with those names.
    Blank lines and lines exactly at the ratio are kept. Null text stays null, has zero lines and counts as a page; a
    page containing only boilerplate becomes empty. Pages with a null host are treated as one site, and duplicate rows
    count as separate pages. Runtime is linear in page length, and empty input produces empty output.

    Args:
        docs: DataFrame with ``doc_id``, ``text`` and the host column.
        host_col: Name of the column that identifies a page's site.
        max_ratio: Maximum fraction of a site's pages that a line can appear on and still be kept.
        min_pages: Lines that appear on fewer pages are always kept, so small sites do not lose all their text.
        count_copies: If false, pages of a site with identical lines are counted once, and near-duplicates (pages with
            almost no unique content) are not counted. A heavily duplicated article then loses only the lines it shares
            with other pages, and keeps its body so that downstream deduplication can select one copy.
    """
    row_key = build_row_key(host_col, "text")
    lines = split("text", "\n")
    line_hashes = transform(lines, _hash_line)
    columns = [
        row_key.alias("key"),
        xxhash64(host_col).alias("site"),
        line_hashes.alias("hashes"),
    ]
    pages = materialize(
        docs.select(
            columns
            if count_copies
            else [*columns, _compute_minhash_sketch(col("text")).alias("sketch")]
        )
    )

    counted_pages = (
        pages if count_copies else _drop_near_duplicate_pages(pages, min_pages)
    )
    site_page_counts = counted_pages.groupBy("site").agg(count("*").alias("site_pages"))
    page_lines = counted_pages.select(
        "site", explode(array_distinct(array_compact("hashes"))).alias("line")
    )
    frequent_lines = (
        page_lines.groupBy("site", "line").count().where(col("count") >= min_pages)
    )
    line_stats = frequent_lines.join(checkpoint_for_join(site_page_counts), "site")
    boilerplate = line_stats.where(col("count") / col("site_pages") > max_ratio).select(
        "site", "line"
    )

    occurrences = pages.select(
        "key", "site", posexplode("hashes").alias("position", "line")
    )
    matches = occurrences.join(checkpoint_for_join(boilerplate), ["site", "line"])
    dropped_col = get_unused_column_name(docs, "dropped")
    flagged_docs = join_array_column(
        docs,
        row_key,
        matches.groupBy("key").agg(collect_set("position").alias("positions")),
        dropped_col,
    )
    return flagged_docs.withColumns(
        {
            "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
            "n_dropped": size(dropped_col).cast("long"),
            "text": when(
                size(dropped_col) > 0, _remove_lines_at(lines, col(dropped_col))
            ).otherwise(col("text")),
        }
    ).drop(dropped_col)


def _drop_near_duplicate_pages(pages: DataFrame, min_pages: int) -> DataFrame:
    """Deduplicate each site's pages and drop those whose sampled shingles nearly all occur on ``min_pages``+ pages."""
    page_hashes = pages.select(
        "site", array_compact("hashes").alias("hashes"), "sketch"
    )
    distinct_pages = checkpoint_summary(
        page_hashes.distinct().withColumn("page", xxhash64("site", "hashes"))
    )
    shingles = distinct_pages.select(
        "page",
        "site",
        size("sketch").alias("sampled"),
        explode("sketch").alias("shingle"),
    )
    shingles = shingles.withColumn("shingle", xxhash64("site", "shingle"))
    frequent_shingles = (
        shingles.groupBy("shingle")
        .count()
        .where(col("count") >= min_pages)
        .select("shingle")
    )
    shared_counts = (
        shingles.join(checkpoint_for_join(frequent_shingles), "shingle")
        .groupBy("page", "sampled")
        .count()
    )
    near_duplicates = shared_counts.where(
        col("count") >= _COPIED_SHINGLE_RATIO * col("sampled")
    ).select("page")
    return distinct_pages.join(
        checkpoint_for_join(near_duplicates), "page", "left_anti"
    )


def _compute_minhash_sketch(text: Column) -> Column:
    """Return a bottom-k MinHash sketch of the word shingles. Binding the words in a lambda splits the text only once."""

    def select_smallest_hashes(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - _SHINGLE_WORDS + 1, lit(1)))
        shingles = transform(
            starts, lambda start: xxhash64(F.slice(words, start, _SHINGLE_WORDS))
        )
        return F.slice(sort_array(array_distinct(shingles)), 1, _SKETCH_SHINGLES)

    return transform(
        array(array_remove(split(text, r"\s"), "")), select_smallest_hashes
    )[0]


def _hash_line(line: Column) -> Column:
    trimmed = btrim(line, lit(" \t\r"))
    return when(trimmed != "", xxhash64(trimmed))


def _remove_lines_at(lines: Column, positions: Column) -> Column:
    """Join the lines not in ``positions``. The outer lambda evaluates the array once, keeping the runtime linear."""

    def join_remaining_lines(line_array: Column) -> Column:
        remaining_positions = array_except(
            sequence(lit(0), size(line_array) - 1), positions
        )
        return concat_ws(
            "\n", transform(remaining_positions, lambda position: line_array[position])
        )

    return transform(array(lines), join_remaining_lines)[0]
