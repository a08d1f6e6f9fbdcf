"""Build small test corpora. All texts, chat turns and credentials in these tests are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
TABLE_SCHEMAS = {
    "documents": dict(doc_id=LONG, text=TEXT),
    "benchmark": dict(item_id=LONG, text=TEXT),
    "labels": dict(doc_id=LONG, quality=INT, toxic=INT),
    "pages": dict(page_id=LONG, url=TEXT, html=TEXT),
    "embeddings": dict(vec_id=LONG, embedding=pa.list_(pa.float32())),
    "conversations": dict(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT),
}

SYLLABLES = "ba be bi ko ku la le mi mo na ne po ri ru sa se ta tu vé wo za".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count key start end score label length position window words number piece component_id kept "
    "digest bucket n_words offset rule kind _document clear tail first content"
).split()


def make_arrow_table(name: str, rows) -> pa.Table:
    records = [dict(zip(TABLE_SCHEMAS[name], row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows=()) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns to ``df`` whose names could collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def write_corpus(folder: Path, **tables) -> str:
    """Write all corpus tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, name: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(TABLE_SCHEMAS[name]))
    return [tuple(row.values()) for row in table.to_pylist()]


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_prose(rng: random.Random, n_sentences: int) -> str:
    lengths = [rng.randint(4, 14) for _ in range(n_sentences)]
    return " ".join(
        " ".join(random_words(rng, length)).capitalize() + "." for length in lengths
    )


def random_junk(rng: random.Random) -> str:
    words = random_words(rng, rng.randint(20, 200))
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), "$$$ ".join(words)]
    )


def perturb_words(rng: random.Random, words: list[str], n_changes: int) -> str:
    """Join ``words`` into a text, replacing ``n_changes`` of them with unique random words."""
    changed_indices = set(rng.sample(range(len(words)), n_changes))
    return " ".join(
        f"x{rng.random()}" if i in changed_indices else word
        for i, word in enumerate(words)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
