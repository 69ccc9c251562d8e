"""Batch jobs that apply each operator to a full stored table with production settings.

Jobs that train a model exclude one fold of the documents and flag it as ``held_out``, so that their
results can be evaluated on unseen data.
"""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.bpe import BytePairCodec, encode_documents
from riskframe.llm.chat import ChatFormat
from riskframe.llm.documents import in_fold
from riskframe.llm.hash_index import exact_copies
from riskframe.llm.host_rules import apply_quality_rules
from riskframe.llm.jaccard import JaccardJoin
from riskframe.llm.language_id import LanguageIdentifier
from riskframe.llm.lm_scoring import LanguageModel
from riskframe.llm.mixing import Mixture
from riskframe.llm.quality_ranker import classify_quality
from riskframe.llm.toxicity import PositiveUnlabelledLearner
from riskframe.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (3, 1, 2)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on six of seven folds."""
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(7, 2)
    scored_df = LanguageModel.fit(docs.where(~is_held_out)).score(docs)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), *scored_df.columns[1:]
    )


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates."""
    return exact_copies(_read_documents(spark, data_dir)).drop("row_key")


def rank_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels of four of five folds."""
    is_held_out = in_fold(5, 0)
    labels = _read_labels(spark, data_dir, "quality").where(~is_held_out)
    scored_df = classify_quality(
        _read_documents(spark, data_dir), labels, pass_mark=QUALITY_THRESHOLD
    )
    return _with_prediction(scored_df, is_held_out)


def plan_training_mix(docs: DataFrame) -> Mixture:
    """Plan a mix of 150% of the corpus, cycling source weights 3, 1, 2, with at most two epochs."""

    def assign_weights(sources: list[str | None]) -> list[int]:
        return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))

    return Mixture.plan(docs, assign_weights, volume=1.5, max_passes=2)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the training mix, and to which shards."""
    return plan_training_mix(_read_documents(spark, data_dir, "source")).usage()


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = _read_documents(spark, data_dir, "lang")
    is_held_out = in_fold(4, 2)
    predictions = LanguageIdentifier.fit(docs.where(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits"
    )


def detect_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Negative labels are only used to estimate the class prior."""
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(4, 2)
    labels = _read_labels(spark, data_dir, "toxic").where(~is_held_out)
    prior = labels.agg(F.avg("label")).first()[0] or 0.0
    model = PositiveUnlabelledLearner().fit(docs, labels.where("label = 1"), prior)
    return _with_prediction(model.score(docs), is_held_out)


def with_token_digests(encoded_df: DataFrame) -> DataFrame:
    """Add ``n_tokens`` and SHA-256 digests of the token ids and decoded text; drop ``decoded``."""
    digests = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(
            F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded_df.withColumns(digests).drop("decoded")


def tokenize_documents(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests for auditing both steps."""
    codec = BytePairCodec.load(ranks_file)
    encoded_df = encode_documents(_read_documents(spark, data_dir), codec, decode=True)
    return with_token_digests(encoded_df).drop("token_ids")


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its connected component of near-duplicates."""
    return JaccardJoin().components(_read_documents(spark, data_dir)).drop("row_key")


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics and mark documents that pass the base and host rules as ``kept``."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = apply_quality_rules(_read_documents(spark, data_dir, "source"))
    return evaluated_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "host", "host_rate"
    )


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text, along with the spans written by the assistant."""
    return ChatFormat().render(read_conversations(spark, data_dir))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table, which has one row per turn."""
    columns = ["conv_id", "turn", "role", "text"]
    return read_table(spark, data_dir, "conversations", columns).select(*columns)


def _read_documents(spark: SparkSession, data_dir: str, *needed: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", ["doc_id", "text", *needed])


def _read_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels", ["doc_id", name])
    return labels.select("doc_id", F.col(name).cast("int").alias("label")).dropna()


def _with_prediction(scored_df: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
