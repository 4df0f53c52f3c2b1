"""Queries that run the corpus operators with production parameters on the full standard tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url) and ``embeddings`` (vec_id, embedding). Tokenizer files are read from ``tokenizer_dir``, which defaults
to the TOKENIZER_DIR environment variable.
"""

import json
import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    from_json,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from millrace.llm.byte_bpe import decode_ids, encode_texts, read_vocabulary
from millrace.llm.context_mixing import train_context_mixer, with_code_length
from millrace.llm.embedding_dedup import find_embedding_duplicates
from millrace.llm.frames import is_finite_vector
from millrace.llm.line_dedup import drop_boilerplate_lines
from millrace.llm.near_dedup import cluster_near_duplicates
from millrace.llm.packing import tokenize_into_pieces, pack_pieces
from millrace.llm.personal_data import ENTITY_TYPES, TERM_KIND, find_personal_data
from millrace.llm.quality import train_quality_model, with_quality_score
from millrace.llm.top_k import quantise, top_inner_products
from millrace.llm.toxicity import train_toxicity_model, with_toxicity_score
from millrace.llm.unigram import count_tokens, with_unigram_score
from millrace.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    classify_urls,
    train_url_model,
)
from millrace.llm.whitening import deduplicate_vectors, fit_whitening, whiten
from millrace.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on the ``labelled`` URLs (url, verdict).

    If ``labelled`` is None, the model is trained on the pages that match a rule.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    model = train_url_model(
        apply_rules(pages, URL_RULES) if labelled is None else labelled
    )
    classified_df = classify_urls(pages, URL_RULES, model)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    return build_packing_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents, replacing each piece's token ids with a checksum."""
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for every 20th vector, after scaling by 64 and flooring."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"), 64)
    return top_inner_products(vectors.where(col("vec_id") % 20 == 0), vectors, 20)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from each document."""
    cleaned_df = drop_boilerplate_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned_df.select("doc_id", "source", "n_lines", "n_dropped", "text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under context-mixing and word unigram models, with one of five folds held out."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", _is_in_fold(1).alias("held_out"), "text"
    )
    train_df = docs.where(~col("held_out"))
    scored_df = with_unigram_score(
        with_code_length(docs, train_context_mixer(train_df)), count_tokens(train_df)
    )
    score = (-math.log10(2) * col("bits")).alias("score")
    baseline_cols = ["n_tokens", "n_known", "train_tokens", "base_score"]
    return scored_df.select(
        "doc_id", "held_out", *baseline_cols, score, "bits_per_byte"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII entity counts by kind, a hash of the entity spans, and all spans including sensitive terms."""
    spans_df = find_personal_data(read_corpus_table(spark, data_dir, "documents"))

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    entity_spans = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    return spans_df.select(
        "doc_id",
        *[count_spans(entity_type.name) for entity_type in ENTITY_TYPES],
        sha2(serialize_spans(entity_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        count_spans(TERM_KIND),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's degree and connected component in the graph of pairs with cosine similarity >= 0.95."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), 0.95
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and weighted Jaccard similarity >= 0.8."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded bytes."""
    vocabulary = read_vocabulary(get_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    decoded_df = decode_ids(
        encode_texts(read_corpus_table(spark, data_dir, "documents"), vocabulary),
        vocabulary,
    )
    return decoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's toxicity, holding out the labels of one of five folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    scored_df = with_toxicity_score(
        docs, train_toxicity_model(docs, labels.where(~_is_in_fold(0)))
    )
    return scored_df.select(
        "doc_id", _is_in_fold(0).alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's quality, holding out the labels of one of five folds from training. Scores >= 0.3 pass."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    scored_df = with_quality_score(
        docs, train_quality_model(docs, labels.where(~_is_in_fold(0))), threshold=0.3
    )
    return scored_df.select(
        "doc_id", _is_in_fold(0).alias("held_out"), "score", "predicted"
    )


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each finite vector, scaled by 256 and floored, along the top four principal components of the distinct vectors.

    ``deviation`` is the exact squared distance from the mean multiplied by ``n`` squared, or null on 64-bit overflow.
    """
    vector = col("embedding").cast("array<double>")
    finite_df = read_corpus_table(spark, data_dir, "embeddings").where(
        is_finite_vector(vector)
    )
    vectors = finite_df.select(
        "vec_id", transform(vector, lambda x: floor(256 * x)).alias("embedding")
    )
    distinct_vectors = deduplicate_vectors(vectors)
    model = fit_whitening(distinct_vectors, components=4)
    whitened_df = whiten(vectors, model).select(
        "vec_id",
        _sum_squared_deviations(distinct_vectors, model.count).alias("deviation"),
        "whitened",
    )
    return whitened_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        lit(model.explained.tolist())
        .cast("array<double>")[col("place")]
        .alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )


def _sum_squared_deviations(vectors: DataFrame, count: int) -> Column:
    """Sum ``(count * x - S) ** 2`` over all dimensions, where S is the dimension's total over the integer ``vectors``."""
    exploded_df = vectors.select(posexplode("embedding").alias("place", "x"))
    dimension_sums = sorted(
        exploded_df.groupBy("place")
        .agg(F.sum(col("x").cast("decimal(20,0)")))
        .collect()
    )
    # Decompose S into count * whole + rest so that intermediate values overflow only if the result does.
    means_json = json.dumps(
        [
            dict(zip(("whole", "rest"), divmod(int(total), count)))
            for _, total in dimension_sums
        ]
    )

    def squared_deviation(x: Column, mean: Column) -> Column:
        centred = try_subtract(coalesce(x, lit(0)), coalesce(mean["whole"], lit(0)))
        scaled = try_subtract(
            try_multiply(centred, lit(count)), coalesce(mean["rest"], lit(0))
        )
        return try_multiply(scaled, scaled)

    squares = zip_with(
        "embedding",
        from_json(lit(means_json), "array<struct<whole: long, rest: long>>"),
        squared_deviation,
    )
    return aggregate(squares, lit(0).cast("long"), try_add)


def _is_in_fold(fold: int) -> Column:
    """Check whether a document is in the given fold, one of five assigned by id hash. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)
