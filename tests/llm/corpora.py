"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two  words",
    "ÉCOLE École école İstanbul K Straße ΟΔΟΣ",
    "日本語のテキスト、句読点。 emoji 👩‍👩‍👧 é ́x",
    "it's we'll THEY'RE  three   spaces\n\n  line nbsp em\u0085nel　wide \x1c\x1f end  ",
    "nul\x00byte <|endoftext|> a<|startoftext|>b 12345 3.14,word!!'s...",
    "x" * 3000,
]

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_COLUMNS = [
    *"doc row row_key key copy part before intervals changed kinds new count pos col c0 c1".split(),
    "Anchor",
    "a.b",
    "tick`tock",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a three-partition corpus from ``(doc_id, text)`` pairs. A text without an ID uses its list index."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def assert_clashing_columns_kept(rows: list[dict]) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def collect_sorted_rows(df: DataFrame) -> list[dict]:
    """Collect the rows sorted by ``doc_id``, nulls first."""
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0),
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def texts_by_id(data_dir: str) -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_table_rows(data_dir, "documents")
        )
    )


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random alphabetic words. A small vocabulary produces repeated n-grams."""
    digits_to_letters = str.maketrans(string.digits, "aenrstilou")
    return " ".join(
        str(rng.randrange(vocab_size)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def normalised_words(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
