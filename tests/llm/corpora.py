"""Helpers for building small test corpora from synthetic words."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from slotmetrics.llm.tables import CORPUS_TABLES
from tests.builders import make_df

SYLLABLES = {
    "north": "th er ing an st on wh ble ed re ly ha".split(),
    "south": "ció os ña ll ez ra do mente ue bo ga í".split(),
    "east": "ни ко ва ст ро ле жи ту да ме по ск".split(),
    "west": "ky pp uu jä kk ii vy ää pj mm yy zx".split(),
}
# Names that collide with the operators' temporary columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "value",
    "label",
    "count",
    "group",
    "_key",
    "_salt",
    "_record",
    "_found",
    "_plan",
    "a.b",
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "array<double>": pa.list_(pa.float64()),
}


def generate_text(seed, words=80, language="north"):
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )


def make_documents_df(spark, texts):
    """Build a ``(doc_id, text)`` DataFrame, using each text's index as its ID unless it is an ``(id, text)`` tuple."""
    rows = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    return make_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(df):
    rows = df.collect()
    return bool(rows) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def collect_by_id(df, column, key="doc_id"):
    return {row[key]: row[column] for row in df.collect()}


def write_corpus(output_dir, **tables):
    """Write all corpus tables as Parquet, empty unless rows are given, and return the output directory."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, ddl in CORPUS_TABLES.items():
        schema = pa.schema(
            {
                field: _ARROW_TYPES[dtype]
                for field, dtype in map(str.split, ddl.split(","))
            }
        )
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in tables.get(name, [])], schema
        )
        pq.write_table(arrow_table, f"{output_dir}/{name}.parquet")
    return str(output_dir)
