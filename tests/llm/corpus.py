"""Helpers for building small test corpora. All texts, addresses and sources are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from chatpulse.llm.tables import BENCHMARK, CONVERSATIONS, DOCUMENTS, LABELS, PAGES

TABLES = (DOCUMENTS, PAGES, BENCHMARK, LABELS, CONVERSATIONS)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " Two\twords\n",
    "no\u00a0break and\x1cno\u2028split",
    "\u00c9COLE \u00e9cole \U0001f680 \x00 #tag <b> a|b",
    "same line\n\nsame line\n \nsame line\r\n",
    "ha ha ha ha",
]

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
}
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu \u00e9n \u00f6r".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate text from synthetic words, with shorter words repeating more often."""
    rng = random.Random(seed)
    lengths = rng.choices([1, 2, 3, 4], k=num_words)
    return " ".join("".join(rng.choices(_SYLLABLES, k=length)) for length in lengths)


def arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [(name, _TYPES[dtype]) for name, dtype in map(str.split, schema.split(", "))]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark, rows, schema: str = DOCUMENTS.schema):
    """Create a multi-partition DataFrame, filling missing trailing values with nulls."""
    return spark.createDataFrame(arrow_table(rows, schema)).repartition(3)


def documents(spark, texts):
    """Create a documents DataFrame with IDs starting at 0 and null language and source."""
    return table(spark, enumerate(texts))


def with_conflicting_columns(df, *names: str):
    """Add columns that collide with an operator's internal columns, plus one with a dotted name."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*names, "count", "a.b", "__"))
    )


def count_shuffled_rows(df) -> int:
    """Execute `df` and return the total shuffle records written in its final physical plan."""
    df.collect()

    def count_records_written(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_records_written(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_records_written(node.plan())
        child_total = sum(
            count_records_written(node.children().apply(i))
            for i in range(node.children().size())
        )
        if node_type == "ShuffleExchangeExec":
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    return count_records_written(df._jdf.queryExecution().executedPlan())


def stored_documents(spark, data_dir: Path, rows):
    """Write `rows` to Parquet and read them back, so the input plan contains no shuffle."""
    return DOCUMENTS.read(spark, write_tables(data_dir, documents=rows))


def write_tables(data_dir: Path, **rows_by_table) -> str:
    """Write all corpus tables to `data_dir`. Unspecified tables are written empty."""
    for table_def in TABLES:
        data = arrow_table(rows_by_table.get(table_def.name, []), table_def.schema)
        pq.write_table(data, table_def.path(str(data_dir)))
    return str(data_dir)


def run_sql(query: str, data_dir: str) -> list[tuple]:
    conn = duckdb.connect(config={"threads": 2})
    for table_def in TABLES:
        conn.read_parquet(table_def.path(data_dir)).create_view(table_def.name)
    return conn.sql(query).fetchall()
