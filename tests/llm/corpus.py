"""Small synthetic corpora and simple reference implementations of logic shared by several operators."""

import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "a b address bucket chances component component_id copies copy count declared domain end fingerprint head host "
    "identity key length list lot n_hit n_tokens n_words path pool prior range rest row rule score segment size slot "
    "spans start target targets taken term terms vector verdict vote weight"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text whose word frequencies are roughly as skewed as in natural language."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na re si tu vo wa zé".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 4])))
        for _ in range(num_words)
    )


# Exceeds both the batch size and the number of words processed at once.
VERY_LONG_TEXT = generate_text(0, 300_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00",
    "ÉCOLE École\u00a0école 東京 🙂",
    "w" * 100_000,
    VERY_LONG_TEXT,
]


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *[lit(name).alias(name) for name in CLASHING_COLUMNS])


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str | pa.Schema
) -> DataFrame:
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(
    spark: SparkSession,
    texts: list,
    ids: list | None = None,
    sources: list | None = None,
) -> DataFrame:
    """Create a documents DataFrame that also includes all ``CLASHING_COLUMNS``."""
    rows = zip(
        ids or range(len(texts)), texts, sources or ["web"] * len(texts), strict=True
    )
    return with_clashing_columns(
        create_dataframe(
            spark,
            [
                (doc_id, text, "en", source, len(text or ""))
                for doc_id, text, source in rows
            ],
            DOCUMENT_SCHEMA,
        )
    )


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def by_id(rows: DataFrame) -> dict:
    """Collect rows as dictionaries keyed by the first column, which must be unique."""
    records = rows.toArrow().to_pylist()
    records_by_id = {row[rows.columns[0]]: row for row in records}
    assert len(records_by_id) == len(records)
    return records_by_id


def collect_multiset(rows: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, rows.select(*columns).collect()))


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def label_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
