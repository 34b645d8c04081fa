"""Small test corpora. All texts are synthetic, including the malformed ones."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from songmart.storage.scratch import Scratch

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "no\u00a0break and\u2028other\x1cspaces\x85stay inside",
    "\U0001f3b5 e\u0301 É İ ΟΔΟΣ \x00 \ufeff <#> a|b",
    "same line\nsame line\r\n\n \nsame line",
    "a a a a",
    "12 34 ... !!",
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row size group position fingerprint document candidates counts bucket draw quality "
    "score offset count key place phase partition odd.name"
).split()


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    """Create a Parquet-backed DataFrame from `rows`, which may be empty."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return Scratch(spark).keep(spark.createDataFrame(arrow_table, schema).coalesce(3))


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    sources: Sequence[str | None] = ("web",),
    langs: Sequence[str | None] = ("en",),
) -> DataFrame:
    """Create documents from `texts`, cycling through `sources` and `langs`. Default IDs start at 0."""
    rows = (
        (
            doc_id,
            text,
            langs[i % len(langs)],
            sources[i % len(sources)],
            text and len(text) or 0,
        )
        for i, (doc_id, text) in enumerate(zip(ids or range(len(texts)), texts))
    )
    return table(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = (name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns)
    return df.withColumns({name: lit(name) for name in extra_cols})


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    """Generate sentences of random words built from `syllables`."""
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(word + rng.choice(separators) for word in words).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
