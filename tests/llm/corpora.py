"""Small synthetic corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    row listed count key size weight source_key copies target host path logit score kept found
    fingerprint component_id node bucket digest part position hash tokens seeds words gram family
    paragraph entry moment depth n_tokens measures site dimensions _salt a.b
""".split()


def create_df(spark, schema: str, records: Iterable[tuple]):
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark, records: Iterable[tuple]):
    return create_df(spark, DOCUMENTS_SCHEMA, records)


def with_conflicting_columns(df):
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def generate_random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    component_ids, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
