"""Shared helpers for the corpus tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_arrow_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
TEXT_SCHEMA = "doc_id long, text string"

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]


def words(seed: int, count: int) -> list[str]:
    """Generate synthetic words; different seeds give independent sequences."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def write_corpus(data_dir: Path, **tables: Iterable) -> str:
    """Write the given rows as Parquet tables and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in (
            {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in SCHEMAS}
            | tables
        ).items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def connected_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component = {node: {node} for node in nodes}
    for src, dst in edges:
        if component[src] is not component[dst]:
            merged = component[src] | component[dst]
            component.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component.items()}
