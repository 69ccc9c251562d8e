"""Small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa

SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """row key row_key score size count token node host shard kept label toxic name
    ticket pass block place rate shared _salt""".split()
)


def generate_text(
    seed, num_words, syllables=("ka", "lo", "mi", "ne", "su", "ra", "te", "vo", "pi")
):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\r\n\v\f ", "en", "a"),
    (4, "One", "en", None),
    (5, "oNE", None, "b"),
    (6, "É é ß 😀\u00a0x\u2003y \x1c\x00 z\x85", "fr", "é"),
    (7, generate_text(1, 80), "en", "a"),
    (7, generate_text(1, 80), "en", "a"),
    (7, generate_text(2, 70), "en", "b"),
    (None, generate_text(1, 80), "en", "b"),
    (None, generate_text(3, 60), "de", ""),
    (-8, "12 34 ?!", "en", "a"),
    (9, generate_text(4, 60_000), "de", "b"),
    (10, "a" * 200_001, "en", "b"),
    (11, "spam " * 30_000, "en", "a"),
]


def make_corpus(spark, rows, clashing=False):
    """Create a DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    docs = spark.createDataFrame(table)
    return (
        docs.selectExpr("*", *(f"'x' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES))
        if clashing
        else docs
    )


def lower(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def row_multiset(df, *columns):
    """Collect a DataFrame into a Counter of row tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))
