"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

SYLLABLES = {
    "aa": ["ta", "ko", "mi", "ren", "su", "na", "shi", "yo", "ka", "ru"],
    "bb": ["bor", "gast", "üm", "pfl", "ung", "schw", "ei", "zw", "ach", "keit"],
    "cc": ["да", "ни", "ко", "вер", "ст", "ла", "мо", "ре", "жу", "ть"],
}
DOCUMENT_SCHEMA = pa.struct(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = """_bucket _hot _salt block chance component copies fingerprint group_key group_size hits host kept
    length margin matches measures offset path place rows score shard size slot start taken target text_hash
    text_sha256 weight winner words""".split()


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        f"{word}." if rng.random() < 0.1 else word for word in words
    ).capitalize()


def odd_documents() -> list[tuple]:
    """Return edge-case rows: nulls in every column, empty and very long texts, ties, and duplicate texts and IDs."""
    duplicate_text = generate_text(100, 300)
    long_text = generate_text(101, 60_000)
    rows = [(i, generate_text(i, 5 + 7 * i), "aa", f"s{i % 4}") for i in range(30)]
    rows += [(40 + i, duplicate_text, "aa", "s0") for i in range(20)]
    return rows + [
        (60, None, None, None),
        (61, "", "aa", "s1"),
        (62, " \t\n\x0b\x0c\r", "aa", "blank"),
        (63, "One", "aa", None),
        (64, "one two THREE \x1c É\x00 😀", "aa", "😀"),
        (65, long_text, "aa", "s2"),
        (66, long_text + " tail", "aa", "s2"),
        (67, duplicate_text.replace(" ", "  \n"), "aa", "s3"),
        (68, duplicate_text.upper(), "aa", "～"),
        (69, "x" * 5000, None, "s1"),
        (70, "said twice over", "aa", "s1"),
        (70, "said twice over", "aa", "s1"),
        (71, "one id for this", "aa", "s2"),
        (71, "and for that as well", "aa", "s2"),
        (None, "a row without an id", "aa", "s3"),
        (None, duplicate_text, "aa", "s3"),
        (-(2**63), "the least id", "aa", "s0"),
        (2**63 - 1, "the greatest id", "aa", "s0"),
    ]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.StructType = DOCUMENT_SCHEMA
) -> DataFrame:
    table = pa.table(pa.RecordBatch.from_struct_array(pa.array(rows, schema)))
    return spark.createDataFrame(
        table if len(table) else [], from_arrow_schema(table.schema)
    )


def make_text_df(spark: SparkSession, *texts: str | None) -> DataFrame:
    return make_df(
        spark, [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
