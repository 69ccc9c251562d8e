"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes the SparkSession, the previous stage's output and the data directory. Every stage
except the last preserves the input schema. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.bpe import BytePairCodec, encode_documents
from riskframe.llm.documents import filter_documents
from riskframe.llm.hash_index import exact_copies
from riskframe.llm.jaccard import JaccardJoin
from riskframe.llm.jobs import plan_training_mix, with_token_digests
from riskframe.llm.language_id import LanguageIdentifier
from riskframe.llm.scratch import materialize
from riskframe.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on ``lang``; drop texts with no letters or no likely language."""
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts and repeated rows, keeping the row with the largest id."""
    return filter_documents(docs, exact_copies)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of near-duplicates."""
    return filter_documents(docs, JaccardJoin().components)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 2 times according to the training mix, into shuffled shards."""
    return plan_training_mix(docs).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, adding digests of the ids and of the decoded text."""
    return with_token_digests(encode_documents(docs, BytePairCodec.load(), decode=True))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text", "lang", "source"])
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
