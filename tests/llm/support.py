"""Small test corpora and shared reference implementations. All texts defined here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook import equivalent_sql
from tests.support.compare import collect_rows, sample_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "é\u00a0É 日本語 🙂 \x00 a\x1fb",
]

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu st ing er".split()
)
_COMMON_WORDS = "the of and to in a is that".split()


def generate_words(seed: int, length: int) -> list[str]:
    """Generate synthetic words, mixed with frequent stop words to mimic real prose."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        )
        for _ in range(length)
    ]


def text(*parts: Sequence[str]) -> str:
    return " ".join(word for part in parts for word in part)


def replace_random_words(words: Sequence[str], seed: int, num_edits: int) -> list[str]:
    """Return ``words`` with ``num_edits`` random positions replaced by unique tokens."""
    positions = set(random.Random(seed).sample(range(len(words)), num_edits))
    return [
        f"edit{seed}x{pos}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


def words_of(content: str | None, fold_case: bool = False) -> list[str]:
    content = (content or "").encode().lower().decode() if fold_case else content or ""
    return re.findall(r"[^\x20\x09-\x0D]+", content)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts)).repartition(
        3, "doc_id"
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, with the name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in names))


def read_sample_rows(name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{sample_dir(scale)}/{name}.parquet").to_pylist()


def run_reference_sql(name: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return collect_rows(conn.sql(equivalent_sql.load(name)).to_arrow_table())


def components_by_brute_force(
    sets: Mapping[int, set], threshold: str
) -> dict[int, int]:
    """Map each ID to the smallest in its connected component, using all-pairs Jaccard similarity."""
    labels = {key: key for key in sets}
    for (left_id, left_set), (right_id, right_set) in combinations(sets.items(), 2):
        overlap = len(left_set & right_set)
        if overlap and overlap >= Fraction(threshold) * (
            len(left_set) + len(right_set) - overlap
        ):
            low, high = sorted([labels[left_id], labels[right_id]])
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels
