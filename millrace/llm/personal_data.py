"""Detect and redact personal data (PII) and the terms that disclose it, using only DataFrame functions.

Protected entities are detected with regular expressions. Masking an entity c is not enough if a co-occurring term t
rarely appears without it: t then reveals PMI(c; t) = log(p(c, t) / (p(c) p(t))) of the entity's information content
IC(c) = -log p(c). The ratio PMI / IC is the term's *disclosure*, following Sánchez and Batet, "C-sanitized: a privacy
model for document redaction and sanitization" (2016). All probabilities are relative document frequencies in the corpus.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_union,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    decode,
    encode,
    explode,
    floor,
    forall,
    isnotnull,
    isnull,
    least,
    left,
    length,
    lit,
    log,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    try_divide,
    upper,
    when,
    xxhash64,
)

from millrace.llm.frames import (
    checkpoint_for_join,
    build_row_key,
    checkpoint_summary,
    text_or_empty,
    join_array_column,
)
from millrace.session import materialize

TERM_KIND = "term"

_ALPHANUMERIC_PATTERN = r"[\p{L}\p{M}\p{N}]"
_UTF32_BOM = b"\x00\x00\xfe\xff"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_valid_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    luhn_terms = transform(
        split(reverse(_extract_digits(value)), ""), compute_luhn_term
    )
    has_valid_checksum = (
        aggregate(luhn_terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    )
    return when(
        length(_extract_digits(value)).between(14, 19), has_valid_checksum
    ).otherwise(False)


def _is_valid_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


class EntityType(NamedTuple):
    """An entity type: a cheap prefilter regex (``clue``) found in every match, the full ``pattern``, and a validator."""

    name: str
    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not affect what is matched. They prevent quadratic backtracking and
# stack overflows on long character runs.
ENTITY_TYPES = (
    EntityType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    EntityType("ip", r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_valid_ipv4),
    EntityType(
        "card", r"[0-9][ 0-9-]{13}", r"[0-9](?:[ -]?[0-9]){13,}+", _is_valid_card_number
    ),
    EntityType("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_valid_phone_number),
)


def first_letters(term: Column) -> Column:
    """Generalise a term to a prefix wildcard: its first half, capped at three characters, followed by an asterisk."""
    return concat(
        left(term, least(floor(length(term) / 2), lit(3)).cast("int")), lit("*")
    )


def find_personal_data(
    docs: DataFrame,
    max_disclosure: float = 0.9,
    min_contexts: int = 3,
    generalise: Callable[[Column], Column] = first_letters,
) -> DataFrame:
    """Add a ``spans`` column locating the :data:`ENTITY_TYPES` matches in ``text`` and the terms that disclose them.

    Each span has ``start`` and ``end`` (code point offsets, end exclusive), ``kind``, ``replacement`` and ``covered``
    (the maximum end of the preceding spans). Spans are sorted by start, then in entity type order, with terms last. A
    disclosing term is replaced by its generalisation, or removed if the generalisation also discloses the entity. A
    text with no entities has no spans.

    Null and empty texts have no spans. Long texts are searched in full; see :func:`term_disclosure` for the cost.
    Duplicate rows count as separate documents and get the same spans. Empty input produces empty output. Other columns
    are preserved, except that an existing ``spans`` column is replaced.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        max_disclosure: Maximum fraction of an entity's information content that a term can reveal and still be kept.
        min_contexts: Minimum number of documents with distinct word sets in which a term must co-occur with the entity,
            at any distance. Duplicates add no evidence, and without this minimum every rare word in a text with a rare
            entity would appear to disclose it.
        generalise: Maps a lowercase term to a broader term that is not itself a plain word.
    """
    texts = docs.select(
        build_row_key("text").alias("key"), text_or_empty().alias("text")
    )
    mentions = checkpoint_summary(_find_entity_mentions(texts))
    doc_entities = checkpoint_summary(_find_frequent_entities(mentions, min_contexts))
    disclosures = term_disclosure(texts, doc_entities, min_contexts, generalise)
    disclosing_terms = checkpoint_summary(
        disclosures.where(col("disclosure") > max_disclosure).select("entity", "term")
    )

    placeholder = concat(lit("["), upper("kind"), lit("]")).alias("replacement")
    all_spans = mentions.select("key", "kind", "start", "end", placeholder).unionByName(
        _find_term_spans(texts, doc_entities, disclosing_terms, generalise)
    )
    rank = array_position(
        lit([*(entity_type.name for entity_type in ENTITY_TYPES), TERM_KIND]),
        col("kind"),
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked_spans = all_spans.withColumn("rank", rank).withColumn(
        "covered", coalesce(F.max("end").over(preceding_window), lit(0))
    )
    filtered_spans = ranked_spans.where(
        (col("kind") != TERM_KIND) | (col("end") > col("covered"))
    )
    spans = sort_array(
        collect_list(struct("start", "rank", "end", "kind", "replacement", "covered"))
    )
    return join_array_column(
        docs,
        build_row_key("text"),
        filtered_spans.groupBy("key").agg(spans.alias("spans")),
        "spans",
    )


def redact_personal_data(found: DataFrame) -> DataFrame:
    """Apply the span replacements from :func:`find_personal_data` to ``text``. Null text stays null."""

    def apply_replacements(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            utf32_slice = substring(
                utf32_text, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return decode(concat(lit(_UTF32_BOM), utf32_slice), "UTF-32")

        def build_segment(span: Column) -> Column:
            replacement = when(
                span["end"] > span["covered"], span["replacement"]
            ).otherwise("")
            return concat(slice_text(span["covered"], span["start"]), replacement)

        trailing_text = slice_text(array_max("spans.end"), octet_length(utf32_text) / 4)
        return concat_ws("", transform("spans", build_segment), trailing_text)

    # UTF-32 is fixed-width and the lambda binds the encoded text once, so a slice costs O(slice) rather than O(text).
    redacted_text = transform(array(encode("text", "UTF-32")), apply_replacements)[0]
    return found.withColumn(
        "text", when(size("spans") > 0, redacted_text).otherwise(col("text"))
    )


def term_disclosure(
    texts: DataFrame,
    doc_entities: DataFrame,
    min_contexts: int,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Return ``entity``, ``term`` and ``disclosure`` for words and generalisations that often co-occur with an entity.

    Entities, terms and entity-term pairs are all counted by document frequency. Each document produces one pair for
    every combination of its distinct terms and the entities that ``doc_entities`` lists for its ``key``.
    """

    def add_generalisations(words_col: str) -> Column:
        return array_union(
            words_col, transform(words_col, lambda word: generalise(word))
        )

    entities_by_doc = doc_entities.groupBy("key").agg(
        collect_list("entity").alias("entities")
    )
    lowercase_words = _lowercase_words(array_distinct(_words(col("text"))))
    vocabulary = sort_array(array_distinct(lowercase_words)).alias("words")
    per_document = texts.join(checkpoint_for_join(entities_by_doc), "key").select(
        "entities", vocabulary
    )
    per_entity = per_document.select(explode("entities").alias("entity"), "words")
    contexts = per_entity.groupBy("entity", "words").agg(count("*").alias("documents"))
    # Append a null term as a sentinel to count the entity's own document frequency in the same aggregation.
    cooccurrences = contexts.select(
        "entity",
        "documents",
        explode(array_append(add_generalisations("words"), None)).alias("term"),
    )
    count_exprs = F.sum("documents").alias("with_both"), count("*").alias("contexts")
    pair_counts = cooccurrences.groupBy("entity", "term").agg(*count_exprs)
    frequent_pairs = checkpoint_summary(
        pair_counts.where(col("contexts") >= min_contexts)
    )
    entity_counts = frequent_pairs.where(isnull("term")).select(
        "entity", col("with_both").alias("with_entity")
    )

    doc_words = texts.select(lowercase_words.alias("words"))
    all_terms = doc_words.select(explode(add_generalisations("words")).alias("term"))
    doc_frequencies = all_terms.groupBy("term").agg(count("*").alias("with_term"))
    term_counts = doc_frequencies.join(frequent_pairs.select("term").distinct(), "term")

    information_content = log(texts.count() / col("with_entity"))
    pmi = information_content + log(col("with_both") / col("with_term"))
    pair_stats = frequent_pairs.join(checkpoint_for_join(entity_counts), "entity").join(
        checkpoint_for_join(term_counts), "term"
    )
    return pair_stats.select(
        "entity", "term", try_divide(pmi, information_content).alias("disclosure")
    )


def _find_entity_mentions(texts: DataFrame) -> DataFrame:
    candidate_types = [
        when(
            col("text").rlike(entity_type.clue),
            lit([entity_type.name, entity_type.pattern]),
        )
        for entity_type in ENTITY_TYPES
    ]
    searches = texts.select(
        "key", "text", explode(array_compact(array(*candidate_types))).alias("search")
    )
    searches = searches.select(
        "key", "text", col("search")[0].alias("kind"), col("search")[1].alias("pattern")
    )

    is_valid = coalesce(
        *[
            when(col("kind") == entity_type.name, entity_type.is_valid(col("value")))
            for entity_type in ENTITY_TYPES
        ]
    )
    matches = _find_match_offsets(searches).where(is_valid)
    normalized_value = when(
        col("kind").isin("card", "phone"), _extract_digits(col("value"))
    ).otherwise(lower("value"))
    return matches.withColumn("entity", xxhash64("kind", normalized_value)).drop(
        "value"
    )


def _find_frequent_entities(mentions: DataFrame, min_contexts: int) -> DataFrame:
    """Return ``key`` and ``entity`` for entities that appear in at least ``min_contexts`` documents.

    Entities that appear in exactly the same documents are disclosed by the same terms, so they are merged into one. A
    list of thousands of addresses that exists in a few versions therefore costs no more than a single address.
    """
    doc_entities = mentions.select("key", "entity").distinct()
    doc_set_hash = xxhash64(count("*"), bit_xor(xxhash64("key"))).alias("documents")
    frequent_entities = (
        doc_entities.groupBy("entity")
        .agg(doc_set_hash, count("*").alias("count"))
        .where(col("count") >= min_contexts)
    )
    return (
        doc_entities.join(checkpoint_for_join(frequent_entities), "entity")
        .select("key", col("documents").alias("entity"))
        .distinct()
    )


def _find_term_spans(
    texts: DataFrame,
    doc_entities: DataFrame,
    disclosing_terms: DataFrame,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Return a span for every occurrence of a disclosing term in texts that mention the entity it discloses."""
    disclosed_entities = checkpoint_for_join(
        disclosing_terms.select("entity").distinct()
    )
    disclosed_doc_entities = checkpoint_for_join(
        doc_entities.join(disclosed_entities, "entity")
    )
    candidate_texts = materialize(
        texts.join(disclosed_doc_entities, "key", "left_semi")
    )

    words = candidate_texts.select(
        "key", explode(array_distinct(_words(col("text")))).alias("value")
    )
    term_variants = posexplode(array(lower("value"), generalise(lower("value")))).alias(
        "level", "term"
    )
    term_matches = words.select("key", "value", term_variants).join(
        checkpoint_for_join(disclosing_terms), "term"
    )
    matches_by_word = term_matches.join(
        disclosed_doc_entities, ["key", "entity"], "left_semi"
    ).groupBy("key", "value")
    disclosing_words = matches_by_word.agg(
        F.min("level").alias("lowest"), F.max("level").alias("highest")
    ).where(col("lowest") == 0)
    replacement = when(col("highest") == 0, generalise(lower("value"))).otherwise("")
    replacements = checkpoint_summary(
        disclosing_words.select("key", "value", replacement.alias("replacement"))
    )

    alternation = array_join(collect_list("value"), "|")
    pattern = concat(
        lit(f"(?<!{_ALPHANUMERIC_PATTERN})(?:"),
        alternation,
        lit(f")(?!{_ALPHANUMERIC_PATTERN})"),
    ).alias("pattern")
    searches = candidate_texts.join(
        checkpoint_for_join(replacements.groupBy("key").agg(pattern)), "key"
    )
    match_offsets = _find_match_offsets(searches.withColumn("kind", lit(TERM_KIND)))
    return match_offsets.join(replacements, ["key", "value"]).select(
        "key", "kind", "start", "end", "replacement"
    )


def _find_match_offsets(searches: DataFrame) -> DataFrame:
    """Return the matches of each row's ``pattern`` in its ``text`` with their offsets, deduplicating repeated rows.

    Offsets are cumulative sums of the lengths of the matches and the gaps between them. The gap text is not shuffled.
    """
    values = regexp_extract_all("text", col("pattern"), 0).alias("value")
    split_texts = searches.select(
        "key", "kind", values, split("text", col("pattern")).alias("before")
    )
    matches = arrays_zip("value", "before")
    exploded = split_texts.select(
        "key", "kind", posexplode(matches).alias("number", "match")
    ).select("*", "match.*")
    offset_delta = (length("before") + length("value")).alias("advance")
    distinct_matches = (
        exploded.where(isnotnull("value"))
        .select("key", "kind", "number", "value", offset_delta)
        .distinct()
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy("key", "kind").orderBy("number")
    )
    with_end = distinct_matches.withColumn("end", end_offset)
    return with_end.withColumn("start", col("end") - length("value")).drop(
        "number", "advance"
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"{_ALPHANUMERIC_PATTERN}++"), 0)


def _lowercase_words(words: Column) -> Column:
    return transform(words, lambda word: lower(word))
