"""Map rare spellings to frequent words at edit distance 1, using only built-in DataFrame functions.

Candidate pairs are generated with PartEnum (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006).
Each word is encoded as a binary vector with one dimension per (letter, occurrence number), so one edit flips at most
two dimensions. The dimensions are *partitioned*, and all ways to exclude two parts are *enumerated*; the remaining
parts are hashed into a signature. Words within one edit share a signature, so an equi-join finds every such pair.

Anagrams have identical vectors and would skew the join in a large vocabulary. Each signature therefore also includes
an *anchor*, the first or last half of the word. One edit leaves one of the halves unchanged, so no pair is missed.
"""

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_repeat,
    arrays_overlap,
    bit_count,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    flatten,
    isnotnull,
    left,
    levenshtein,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    replace,
    right,
    shiftright,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from millrace.llm.frames import ascii_lower
from millrace.operators.columns import evaluate_once
from millrace.session import broadcast_if_small, materialize

# Regex character class for ASCII letters and the upper quarter of Latin-1.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

MAX_HAMMING_DISTANCE = 2

# Spark's levenshtein is quadratic even with a threshold, so longer words use an equivalent linear-time check.
_LONG_WORD_BYTES = 256


def extract_words(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LETTER_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, lowercasing only A-Z.

    Full texts are scanned in linear time, and null or empty texts produce no rows. Duplicate input rows are not
    deduplicated. Other columns are ignored.
    """
    tokens = regexp_extract_all("text", lit(f"{letter_pattern}{{{min_length},}}+"), 0)
    token = col("run")
    # translate() is slow and most tokens have no uppercase letters, so apply it only when needed.
    word = when(token.rlike("[A-Z]"), ascii_lower(token)).otherwise(token)
    return docs.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def build_vocabulary(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return ``word`` and its count ``n`` for words with at least ``min_length`` code points and ``min_count`` occurrences."""
    word_counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    return word_counts.where((col("n") >= min_count) & (F.length("word") >= min_length))


def group_variants(vocabulary: DataFrame, ratio: int = 10, parts: int = 4) -> DataFrame:
    """Group spelling variants, returning one row per ``word`` with ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Two words are *neighbours* if they differ by one code point insertion, deletion or substitution. A word's ``form``
    is its most frequent neighbour, with ties broken by code point order, or null unless that neighbour is at least
    ``ratio`` times as frequent. Following ``form`` transitively gives the ``root``, which identifies the group.

    Rows with a null word or without a positive count are dropped, and counts of duplicate words are summed. Words may
    have any length. Empty input gives empty output, and other columns are ignored.

    Args:
        vocabulary: DataFrame with ``word`` and its count ``n``.
        ratio: Minimum frequency ratio of a form to its variant. Must be at least 2.
        parts: See :func:`find_one_edit_pairs`.
    """
    if ratio < 2:
        raise ValueError(
            f"a form must be at least twice as frequent as its variant, not {ratio} times"
        )
    word_counts = (
        vocabulary.where(isnotnull("word") & (col("n") > 0))
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    words = materialize(_repartition_words(word_counts))
    pairs = find_one_edit_pairs(words, parts)
    symmetric_pairs = pairs.select(
        expr("stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)")
    )
    # The union with words supplies each word's own count and retains words that have no neighbours.
    best_neighbour = F.min(
        when(isnotnull("other"), struct((-col("other_n")).alias("negated"), "other"))
    )
    neighbours = symmetric_pairs.unionByName(words, allowMissingColumns=True).groupBy(
        "word"
    )
    neighbour_stats = neighbours.agg(
        F.max("n").alias("n"),
        count("other").alias("n_near"),
        best_neighbour.alias("best"),
    )
    is_variant = expr(f"-best.negated div {ratio} >= n")
    form_cols = {
        "form": when(is_variant, col("best.other")),
        "form_n": when(is_variant, -col("best.negated")),
    }
    forms = materialize(neighbour_stats.withColumns(form_cols).drop("best"))

    resolved_df = forms.join(_resolve_root_forms(forms, ratio), "form", "left")
    return resolved_df.select(
        "word",
        "form",
        coalesce("root", "form", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_one_edit_pairs(words: DataFrame, parts: int = 4) -> DataFrame:
    """Return ``word``, ``n``, ``other`` and ``other_n`` once for each pair at edit distance 1, with ``word < other``.

    The number of words per signature is not capped. Candidates are verified inside the join, first by Hamming distance
    and then by edit distance, so they are never shuffled. A word has at most about 2 * length * alphabet size matches.

    Args:
        words: DataFrame with distinct ``word`` values and their count ``n``.
        parts: Number of parts to split the dimensions into, at least 3. More parts produce more signatures and fewer
            false positives, but the same result.
    """
    if parts <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"at least {MAX_HAMMING_DISTANCE + 1} parts are needed, not {parts}"
        )
    signatures = build_word_signatures(words, parts)
    word = col("one.word")
    other = col("other.word")
    is_within_hamming_bound = (
        bit_count(col("one.bits").bitwiseXOR(col("other.bits"))) <= MAX_HAMMING_DISTANCE
    )
    is_candidate = (
        is_within_hamming_bound
        & (word < other)
        & (_is_long_word(word) | (levenshtein(word, other, 1) == 1))
    )
    # Identical column names let both sides of the self-join reuse one shuffle exchange.
    joined_df = (
        signatures.alias("one")
        .join(signatures.alias("other").hint("merge"), "signature")
        .where(is_candidate)
    )
    pairs = joined_df.select(word, "one.n", other, "other.n").toDF(
        "word", "n", "other", "other_n"
    )
    is_match = ~_is_long_word(col("word")) | _is_one_edit_apart(
        col("word"), col("other")
    )
    return (
        evaluate_once(pairs.distinct(), is_near=is_match)
        .where("is_near")
        .drop("is_near")
    )


def build_word_signatures(words: DataFrame, parts: int) -> DataFrame:
    """Return ``signature``, ``word``, ``n`` and ``bits``, the word's vector XOR-folded into 64 bits."""

    def xor_dimensions(map_fn: Callable[[Column], Column]) -> Column:
        return aggregate(
            "dimensions", lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(map_fn(x))
        )

    def hash_projection(part: int) -> Column:
        return xor_dimensions(
            lambda dimension: when(
                pmod(dimension, lit(parts)) == part, dimension
            ).otherwise(0)
        )

    vectors = evaluate_once(
        words.select("word", "n"), dimensions=_hash_letter_occurrences(col("word"))
    )
    bits = xor_dimensions(
        lambda dimension: call_function(
            "shiftleft", lit(1).cast("long"), F.hash(dimension)
        )
    )
    projections = {f"part_{part}": hash_projection(part) for part in range(parts)}
    projected_df = evaluate_once(vectors, bits=bits, **projections)

    def build_signatures(
        anchor_length: Column, excluded_pairs: Sequence[tuple[int, int]]
    ) -> Column:
        anchors = xxhash64(lit("first"), left("word", anchor_length)), xxhash64(
            lit("last"), right("word", anchor_length)
        )
        masked_projections = [
            [lit(1) if part in pair else name for part, name in enumerate(projections)]
            for pair in excluded_pairs
        ]
        return array(
            *[
                xxhash64(anchor, *cols)
                for anchor in anchors
                for cols in masked_projections
            ]
        )

    # The anchor length is half the length of the shorter word in a pair, so even-length words also need shorter anchors
    # to match words with one letter deleted. Such pairs differ in one dimension, so excluding each part once is enough.
    length = F.length("word")
    all_pairs = list(combinations(range(parts), MAX_HAMMING_DISTANCE))
    covering_pairs = [
        (min(part, parts - 2), min(part + 1, parts - 1)) for part in range(0, parts, 2)
    ]
    half_length = shiftright(length, 1)
    deletion_signatures = when(
        (length % 2 == 0) & (length > 0),
        build_signatures(half_length - 1, covering_pairs),
    ).otherwise(array())
    signature = explode(
        concat(build_signatures(half_length, all_pairs), deletion_signatures)
    )
    return projected_df.select(signature.alias("signature"), "word", "n", "bits")


def _hash_letter_occurrences(word: Column) -> Column:
    """Return one hash for each (letter, occurrence number) pair in a word."""

    def hash_occurrences(letter: Column) -> Column:
        num_occurrences = F.length(word) - F.length(replace(word, letter))
        return transform(
            array_repeat(letter, num_occurrences),
            lambda char, index: xxhash64(char, index),
        )

    return flatten(transform(array_distinct(split(word, "")), hash_occurrences))


def _is_long_word(word: Column) -> Column:
    return octet_length(word) > _LONG_WORD_BYTES


def _is_one_edit_apart(word: Column, other: Column) -> Column:
    """Check whether two distinct words are at edit distance 1."""
    mismatch_pos = array_position(
        zip_with(split(word, ""), split(other, ""), lambda a, b: a.eqNullSafe(b)), False
    )

    def get_suffixes(text: Column) -> Column:
        return array(substr(text, mismatch_pos), substr(text, mismatch_pos + 1))

    return arrays_overlap(get_suffixes(word), get_suffixes(other))


def _repartition_words(words: DataFrame) -> DataFrame:
    """Repartition by word with a fixed partition count.

    Each word explodes into many signatures, so AQE must not coalesce these small partitions.
    """
    return words.repartition(
        int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), "word"
    )


def _resolve_root_forms(forms: DataFrame, ratio: int) -> DataFrame:
    """Return ``form`` and ``root`` for forms that are themselves variants, using pointer jumping.

    Each hop multiplies the count by at least ``ratio``, which bounds the chain length. Each join doubles the hops taken.
    """
    variants = forms.where(isnotnull("form"))
    intermediate_forms = variants.join(
        variants.select(col("form").alias("word")).distinct(), "word", "left_semi"
    )
    intermediate_forms = materialize(intermediate_forms.hint("rebalance"))
    max_count_ratio = (
        intermediate_forms.agg(F.max("form_n") / F.min("n")).first()[0] or 1
    )
    roots = intermediate_forms.select(
        col("word").alias("form"), col("form").alias("root")
    )
    hops = 1
    while ratio**hops < max_count_ratio:
        joined_df = roots.join(roots.toDF("root", "further"), "root", "left")
        roots = materialize(
            joined_df.select("form", coalesce("further", "root").alias("root")).hint(
                "rebalance"
            )
        )
        hops *= 2
    return broadcast_if_small(roots)
