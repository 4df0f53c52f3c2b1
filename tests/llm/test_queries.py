"""Tests for the corpus queries and pipeline on sample tables, edge-case rows and empty tables."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from millrace.llm import queries, queries_sql
from millrace.llm.packing import TOKEN_ID_DTYPE, assemble_sequences
from tests.llm.support import SCHEMAS, random_text, run_sql, write_corpus
from tests.llm.test_byte_bpe import REFERENCE_ENCODING
from tests.support import assert_same_rows, data_dir, make_df, collect_sorted_rows

ALL_QUERIES = [
    queries.url_verdicts,
    queries.best_fit_packing,
    queries.exact_top_k,
    queries.line_dedup,
    queries.language_model_scores,
    queries.personal_data_spans,
    queries.embedding_near_dedup,
    queries.minhash_near_dedup,
    queries.byte_bpe_round_trip,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.embedding_whitening,
    corpus_pipeline.run,
]
REFERENCE_SQL = {
    queries.exact_top_k: queries_sql.TOP_INNER_PRODUCTS_SQL,
    queries.line_dedup: queries_sql.TEXTS_WITHOUT_BOILERPLATE_SQL,
    queries.embedding_near_dedup: queries_sql.COSINE_COMPONENTS_SQL,
}


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, query):
    assert_same_rows(
        query(spark, data_dir("sf0.01")),
        run_sql(REFERENCE_SQL[query], data_dir("sf0.01")),
    )


def test_language_model_scores_match_unigram_baseline_and_compress_held_out_text(spark):
    scores = queries.language_model_scores(spark, data_dir("sf0.001")).toArrow()
    expected = run_sql(
        queries_sql.UNIGRAM_SCORES_SQL,
        data_dir("sf0.001"),
        folds=scores.select(["doc_id", "held_out"]),
    )
    assert_same_rows(scores.select(expected.column_names), expected)
    scores_pdf = scores.to_pandas()
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in scores_pdf.doc_id
    ]
    assert (
        scores_pdf[scores_pdf.held_out].bits_per_byte.median() < 3
        and (scores_pdf.score < 0).all()
    )


def test_toxicity_query_is_accurate_on_held_out_documents(spark):
    scores = queries.toxicity_scores(spark, data_dir("sf0.1")).toPandas()
    held_out = scores[scores.held_out].merge(
        pq.read_table(f"{data_dir('sf0.1')}/labels.parquet").to_pandas()
    )
    flag_rate = held_out.groupby("toxic").predicted.mean()
    assert flag_rate[1] > 0.9 and flag_rate[0] < 0.005


def test_toxicity_query_does_not_leak_held_out_labels(spark, tmp_path):
    # The toxic term is synthetic.
    documents = [
        {"doc_id": n, "text": random_text(n, 30) + " grumblewort" * (n % 2)}
        for n in range(60)
    ]
    results = []
    for flip_labels in (False, True):
        (corpus_dir := tmp_path / str(flip_labels)).mkdir()
        labels = [
            (n, 1, n % 2 ^ (flip_labels and zlib.crc32(str(n).encode()) % 5 == 0))
            for n in range(60)
        ]
        corpus = write_corpus(corpus_dir, documents=documents, labels=labels)
        results.append(collect_sorted_rows(queries.toxicity_scores(spark, corpus)))
    assert results[0] == results[1]


def test_bpe_round_trip_digests_match_reference_tokenizer(spark):
    expected = []
    for doc in pq.read_table(f"{data_dir('sf0.01')}/documents.parquet").to_pylist():
        ids = REFERENCE_ENCODING.encode_ordinary(doc["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"])
        ]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(
        queries.byte_bpe_round_trip(spark, data_dir("sf0.01"))
    ) == sorted(expected)


def test_pipeline_keeps_one_near_duplicate_with_text_intact(spark, tmp_path, target):
    near_duplicates = {n: f"{random_text(0, 300)}\nviewed {n} times" for n in range(6)}
    texts = near_duplicates | {n: random_text(n, 80) for n in range(6, 106)}
    rows = [
        {"doc_id": n, "text": f"Home | About\n{text}", "source": "site"}
        for n, text in texts.items()
    ]
    original_batch_size = spark.conf.get(corpus_pipeline.BATCH_SETTING)
    corpus_pipeline.run(spark, write_corpus(tmp_path, documents=rows), target)
    output_rows = collect_sorted_rows(
        spark.read.parquet(f"{target}/personal_data"), "doc_id", "text"
    )
    assert output_rows == [(n, text) for n, text in texts.items() if not 0 < n < 6]
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING) == original_batch_size


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_does_not_truncate_long_text_and_ignores_conflicting_columns(
    spark, tmp_path, name, stage
):
    conflicting_columns = [
        "score",
        "key",
        "row",
        "spans",
        "found",
        "dropped",
        "sketch",
        "kept",
        "ids",
        "length",
        "offset",
        "id",
    ]
    texts = {1: random_text(1, 200_000), 2: None}
    docs = make_df(
        spark,
        SCHEMAS["documents"],
        [{"doc_id": n, "text": text} for n, text in texts.items()],
    )
    result = stage(
        spark,
        docs.selectExpr("*", *[f"'x' AS `{column}`" for column in conflicting_columns]),
        write_corpus(tmp_path),
    )
    if stage is corpus_pipeline.pack:
        tokenizer = Tokenizer.from_file(
            queries.get_tokenizer_path(queries.WORD_TOKENIZER)
        )
        num_tokens = len(tokenizer.encode(texts[1], add_special_tokens=False))
        assert result.groupBy().sum("length").first()[0] == num_tokens + len(texts)
    else:
        assert tuple(result.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        assert dict(collect_sorted_rows(result, "doc_id", "text")) == texts


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The toxic term and the email address are synthetic.
    clean_texts = {n: random_text(n, 120) for n in range(100)}
    toxic_texts = {n: f"{random_text(n, 120)} grumblewort" for n in range(100, 130)}
    texts = {
        n: f"{text}\nAll rights reserved" for n, text in clean_texts.items()
    } | toxic_texts
    texts |= {
        200: clean_texts[0],
        201: f"{clean_texts[1]} more",
        202: "write to jo@mail.example",
        203: None,
        204: "",
    }
    texts |= dict.fromkeys(range(300, 330), texts[2])
    rows = [
        {"doc_id": n, "text": text, "source": "site" if n % 2 else None}
        for n, text in texts.items()
    ]
    labels = [{"doc_id": n, "toxic": int(n in toxic_texts)} for n in range(125)]
    corpus_dir = write_corpus(tmp_path, documents=[*rows, rows[5]], labels=labels)

    packed = corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "stages"))
    expected = clean_texts | {202: "write to [EMAIL]", 203: None}
    redacted_docs = spark.read.parquet(str(tmp_path / "stages" / "personal_data"))
    assert tuple(redacted_docs.columns) == corpus_pipeline.DOCUMENT_COLUMNS
    assert collect_sorted_rows(redacted_docs, "doc_id", "text", "n_chars") == [
        (n, text, text and len(text)) for n, text in expected.items()
    ]
    assert collect_sorted_rows(packed, "doc_id") == [(n,) for n in expected]


def test_pipeline_stores_all_tokens_at_assigned_offsets(spark, tmp_path, target):
    texts = {
        0: random_text(0, 3000),
        1: random_text(1, 200),
        2: random_text(2, 50),
        3: None,
    }
    corpus_dir = write_corpus(
        tmp_path, documents=[{"doc_id": n, "text": text} for n, text in texts.items()]
    )
    packed = corpus_pipeline.run(spark, corpus_dir, target)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE)
        for row in assemble_sequences(packed).collect()
    }
    tokens_by_doc = {n: [] for n in texts}
    for piece in packed.orderBy("piece").collect():
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        assert zlib.crc32(ids.tobytes()) == piece.ids_crc32
        tokens_by_doc[piece.doc_id] += ids.tolist()
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.WORD_TOKENIZER))
    assert tokens_by_doc == {
        n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for n, text in texts.items()
    }


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, target, monkeypatch
):
    corpus_dir = write_corpus(tmp_path, documents=[{"doc_id": n} for n in range(6)])

    def run_pipeline(resume: bool, **stage_filters: str):
        stages = [
            (name, lambda _, docs, __, predicate=predicate: docs.where(predicate))
            for name, predicate in stage_filters.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, corpus_dir, target, resume)

    failing_filter = "assert_true(doc_id < 4, 'broken off') IS NULL"
    with pytest.raises(Exception, match="broken off"):
        run_pipeline(False, first="doc_id > 0", second=failing_filter)
    with pytest.raises(FileExistsError):
        run_pipeline(False, first="doc_id > 0", second="doc_id < 3")
    assert collect_sorted_rows(
        run_pipeline(True, first=failing_filter, second="doc_id < 3"), "doc_id"
    ) == [(1,), (2,)]
    with pytest.raises(FileExistsError):
        run_pipeline(
            True, first=failing_filter, inserted="doc_id > 1", second="doc_id < 3"
        )
