"""Turn raw documents into packed training sequences, removing toxic text, boilerplate, near-duplicates and PII.

Each stage takes the previous stage's output and the directory of the standard tables. Its result is written to Parquet
and read back, so losing an executor never forces earlier stages to be recomputed.

Every stage processes texts without truncation and returns empty output for empty input. All stages except the last
return only the five document columns. Extra input columns are ignored and dropped, regardless of their names.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from millrace.llm.line_dedup import drop_boilerplate_lines
from millrace.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from millrace.llm.packing import tokenize_into_pieces, pack_pieces
from millrace.llm.personal_data import find_personal_data, redact_personal_data
from millrace.llm.queries import WORD_TOKENIZER, read_corpus_table, get_tokenizer_path
from millrace.llm.toxicity import train_toxicity_model, with_toxicity_score
from millrace.session import new_scratch_path
from millrace.sinks.folders import HadoopPath, write_once

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Cap the Arrow batch size: stages share executors and Python workers, which retain the memory of their largest batch.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score above 0.5, computed on the full text.

    Null texts are scored as empty strings, and duplicate rows get the same score. If there are no labels, all rows are
    kept. Extra columns are dropped.
    """
    _set_batch_size_limit(spark)
    model = train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        with_toxicity_score(docs, model)
        .where(col("score") <= 0.5)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source. All rows are kept, even if their text is null or becomes empty.

    Exact duplicates count as one page and near-duplicates are not counted. Otherwise, a heavily duplicated article
    would be emptied before the next stage could keep one copy. Long pages are scanned in full. Extra columns are
    dropped.
    """
    return _recompute_n_chars(drop_boilerplate_lines(docs, count_copies=False))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the lowest ID. Texts are compared without truncation.

    Null and empty texts form a single cluster, and rows with a null ID are kept. Extra columns are dropped.
    """
    _set_batch_size_limit(spark)
    return drop_near_duplicates(docs, cluster_near_duplicates(docs)).select(
        *DOCUMENT_COLUMNS
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that reveal it, scanning each text in full.

    All rows are kept. Texts with nothing to redact, including null and empty ones, are unchanged. Extra columns are
    dropped.
    """
    return _recompute_n_chars(redact_personal_data(find_personal_data(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ``ids``, checksum and sequence position.

    A null or empty text becomes a single end token, and a long text is split into several pieces. Duplicate rows are
    packed separately. Extra columns are dropped. Use ``assemble_sequences`` to get one row per sequence.
    """
    _set_batch_size_limit(spark)
    pieces = tokenize_into_pieces(docs, get_tokenizer_path(WORD_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("minhash_near_dedup", drop_near_copies),
    ("personal_data", hide_personal_data),
    ("best_fit_packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, target: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output. Empty input produces no rows.

    Each stage's output is written atomically to a directory named after the stage, under ``target`` or a new directory
    in ``spark.checkpoint.dir``. With ``resume``, a run on the same input continues after the last completed stage.
    Otherwise, existing output in the target raises ``FileExistsError``.
    """
    target = target or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = f"{target}/{name}"
        if not HadoopPath(spark, folder).exists():
            _run_stage(stage, docs, sf_dir, folder)
            # This stage was recomputed, so any existing downstream output is stale.
            resume = False
        elif not resume:
            raise FileExistsError(f"{folder} holds the result of an earlier run")
        docs = spark.read.parquet(folder)
    return docs


def _run_stage(
    stage: Callable[..., DataFrame], docs: DataFrame, sf_dir: str, folder: str
) -> None:
    """Run a stage and write its output. The stage's batch size must apply until the write ends and is then restored."""
    spark = docs.sparkSession
    original_batch_size = spark.conf.get(BATCH_SETTING)
    try:
        write_once(stage(spark, docs, sf_dir), folder, compression="zstd")
    finally:
        spark.conf.set(BATCH_SETTING, original_batch_size)


def _set_batch_size_limit(spark: SparkSession) -> None:
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )
