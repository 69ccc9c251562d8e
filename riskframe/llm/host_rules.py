"""Document quality rules and host-level filtering.

If most of a host's documents fail the rules, all of its documents are rejected. Failure rates are
noisy for small hosts, so they are first shrunk towards a beta prior fitted across all hosts.
Implemented entirely in Spark SQL.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql import let_binding, literal
from riskframe.llm.documents import WORD_PATTERN, texts
from riskframe.llm.joins import salted_join
from riskframe.llm.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"

# Lower and upper bounds on the prior's strength, as an equivalent number of documents.
PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    The first two are the base rules, which reject a document outright. Failing one of the next
    three only contributes to the host's failure rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_duplicate_line_percent: int = 50
    max_mean_word_length: int = 15
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return a predicate on text metrics that matches overly short or repetitive documents."""
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return (F.col("n_words") < self.min_words) | is_repetitive

    def any_failed(self) -> Column:
        """Return a predicate on text metrics that matches documents failing any rule."""
        return (
            self.base_failed()
            | (100 * F.col("n_symbols") > self.max_symbol_percent * F.col("word_chars"))
            | (
                100 * F.col("n_dup_lines")
                > self.max_duplicate_line_percent * F.col("n_lines")
            )
            | (F.col("word_chars") > self.max_mean_word_length * F.col("n_words"))
        )


def extract_host(source: Column) -> Column:
    """Extract a URL's host (or use the raw value), lowercase it and strip a leading 'www.'."""
    host = F.coalesce(F.try_parse_url(source, F.lit("HOST")), source)
    return F.regexp_replace(F.lower(host), r"^www\.", "")


def compute_text_metrics(docs: DataFrame, source_col: str = "source") -> DataFrame:
    """Return ``doc_id``, ``host`` and the metrics used by the rules (all 0 for empty text).

    ``word_chars`` counts code points within words, ``n_lines`` counts lines containing a word,
    ``n_dup_lines`` counts those that duplicate an earlier line, and ``n_repeat_words`` counts words
    covered by a trigram that occurs more than once in the text.
    """
    word_regex = literal(WORD_PATTERN)
    tokenized_df = texts(
        docs, extract_host(F.col(source_col).cast("string")).alias("host")
    ).selectExpr(
        "doc_id",
        "host",
        f"regexp_extract_all(text, {word_regex}, 0) AS words",
        f"filter(split(text, '\\n'), line -> line RLIKE {word_regex}) AS lines",
        f"regexp_count(text, {literal(SYMBOL_PATTERN)}) AS symbols",
    )
    metrics = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "symbols",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"IF(size(words) < 4, 0, {_words_in_repeated_windows()})",
    }
    return tokenized_df.selectExpr(
        "doc_id", "host", *(f"bigint({v}) AS {k}" for k, v in metrics.items())
    )


def _words_in_repeated_windows() -> str:
    """Build SQL that counts the words covered by repeated trigrams.

    Trigrams are first sorted as packed (hash, start) integers, so only those with matching hashes
    need to be sorted as strings.
    """
    trigram = "words[start], words[start + 1], words[start + 2]"
    packed = f"shiftleft(bigint(hash({trigram})), 32) + start"
    hashed = f"transform(sequence(0, size(words) - 3), start -> {packed})"
    candidates = f"transform({_filter_duplicate_keys(hashed, 'shiftright({}, 32)')}, both -> int(both & 2147483647))"
    trigram_struct = f"named_struct('text', concat_ws(' ', {trigram}), 'start', start)"
    repeated = _filter_duplicate_keys(
        f"transform({candidates}, start -> {trigram_struct})", "{}.text"
    )
    return f"""aggregate(
        sort_array(transform({repeated}, found -> found.start)),
        named_struct('words', 0, 'start', -3),
        (seen, start) -> named_struct(
            'words', seen.words + least(3, start - seen.start), 'start', start),
        seen -> seen.words)"""


def _filter_duplicate_keys(array_expr: str, key_template: str) -> str:
    """Build SQL that keeps the array elements whose key occurs more than once.

    ``key_template`` is a format string that extracts the key, which must be the elements' leading
    sort key.
    """
    key, prev_key, next_key = map(
        key_template.format, ("item", "get(ranked, i - 1)", "get(ranked, i + 1)")
    )
    duplicates = (
        f"filter(ranked, (item, i) -> {key} = {prev_key} OR {key} = {next_key})"
    )
    return let_binding("ranked", f"sort_array({array_expr})", duplicates)


def estimate_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta from per-host ``host_docs`` and ``failures`` by method of moments.

    The greater the overdispersion between hosts, the weaker the prior.
    """
    size = F.col("host_docs").cast("double")
    failures = F.col("failures").cast("double")
    num_hosts, total_docs, total_failures, sum_sq_sizes, weighted_sq_failures = (
        host_stats.agg(
            F.count("*"),
            F.sum(size),
            F.sum(failures),
            F.sum(size**2),
            F.sum(failures**2 / size),
        ).first()
    )
    min_strength, max_strength = PRIOR_STRENGTHS
    mean = total_failures / total_docs if num_hosts else 0.0
    strength = min_strength
    if 0 < mean < 1 and 1 < num_hosts < total_docs:
        chi_square = (weighted_sq_failures - total_failures * mean) / (
            mean * (1 - mean)
        )
        correlation = (chi_square - (num_hosts - 1)) / (
            total_docs - sum_sq_sizes / total_docs - (num_hosts - 1)
        )
        strength = max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``host_docs``, ``failures``, smoothed ``host_rate`` and ``host_failed`` per host."""
    host_stats = materialize(
        metrics_df.dropna(subset="host")
        .groupBy("host")
        .agg(
            F.count("*").alias("host_docs"),
            F.count_if(rules.any_failed()).alias("failures"),
        )
    )
    alpha, beta = estimate_beta_prior(host_stats)
    rate = (F.col("failures") + alpha) / (F.col("host_docs") + alpha + beta)
    return host_stats.withColumns(
        {"host_rate": rate, "host_failed": rate > rules.max_host_failure_rate}
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Return each row's text metrics, its host's evaluation, ``base_failed`` and ``kept``.

    ``source_col`` names a column of URLs or host names. Where it is NULL, the host is unknown and
    only the base rules apply. Duplicate rows each count towards the host's failure rate.
    """
    metrics_df = materialize(compute_text_metrics(docs, source_col))
    salt_by = F.struct("doc_id", "word_chars")
    host_stats = evaluate_hosts(metrics_df, rules)
    joined_df = salted_join(
        metrics_df, host_stats, "host", "host_docs", salt_by, "left"
    )
    should_keep = ~rules.base_failed() & ~F.col("host_failed").eqNullSafe(True)
    return joined_df.withColumns(
        {"base_failed": rules.base_failed(), "kept": should_keep}
    )
