"""Quality rules for documents and their hosts, using built-in expressions only.

If most of a host's documents fail the rules, those that pass are likely to be low quality too.
Each host's failure rate is shrunk towards the mean host rate by a beta prior fitted to all hosts,
so two failures out of two pages do not reject a host, while two thousand out of three thousand do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.documents import WORD_PATTERN, null_to_empty, unpack_rows
from playmart.operators.joins import adaptive_join
from playmart.sources.scratch import materialise, materialise_with_metrics

SYMBOL_PATTERN = r"[#*$%&|<>]"
STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

_WINDOW_WORDS = 3
# Minimum and maximum prior strength, as an equivalent number of documents.
_PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    The first two reject a document. The next three only affect its host's failure rate.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_mean_word_length: float = 15
    max_duplicate_lines_per_word: float = 0.05
    max_host_failure_rate: float = 0.5

    def rejects(self) -> Column:
        n_words = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeated_percent * n_words
        )
        return (n_words < self.min_words) | is_repetitive

    def counts_against_host(self) -> Column:
        n_words = F.col("n_words")
        return (
            self.rejects()
            | (F.col("n_symbols") > self.max_symbols_per_word * n_words)
            | (F.col("word_chars") > self.max_mean_word_length * n_words)
            | (F.col("n_dup_lines") > self.max_duplicate_lines_per_word * n_words)
        )


def evaluate_document_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return text statistics, the host failure rate and quality flags for each row of `docs`.

    `kept` is true unless `base_failed` or `host_failed` is. A null text has no words and fails.
    A document with a null host is evaluated on its text alone and has a null `host_failure_rate`.
    Duplicate rows count separately, ids are only passed through, and other columns are ignored.
    """
    docs_with_host = docs.select("doc_id", F.col(host_col).alias("host"), "text")
    doc_stats = materialise(compute_text_statistics(docs_with_host))
    host_rates = estimate_host_failure_rates(
        doc_stats.withColumn("failed", rules.counts_against_host())
    )
    exceeds_max_rate = F.col("host_failure_rate") > rules.max_host_failure_rate
    return (
        adaptive_join(doc_stats, host_rates, ["host"], "left")
        .select("doc_id", "host", *STATISTIC_COLUMNS, "host_failure_rate")
        .withColumn("base_failed", rules.rejects())
        .withColumn("host_failed", F.coalesce(exceeds_max_rate, F.lit(False)))
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Replace `text` with five count columns. Words are separated by ASCII whitespace.

    `word_chars` counts the code points in words and `n_symbols` the matches of `SYMBOL_PATTERN`.
    `n_dup_lines` counts the non-blank lines that duplicate an earlier line. `n_repeat_words`
    counts the words covered by any word trigram that occurs more than once in the text.
    """
    text = null_to_empty("text")
    tokenised = docs.select(
        F.struct("*").dropFields("text").alias("row"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    counts = [
        F.size("words"),
        F.length(F.concat_ws("", "words")),
        F.col("n_symbols"),
        F.size("lines") - F.size(F.array_distinct("lines")),
        F.size("repeated_words"),
    ]
    stat_columns = {
        name: count.cast("bigint") for name, count in zip(STATISTIC_COLUMNS, counts)
    }
    return unpack_rows(_with_repeated_words(tokenised), **stat_columns)


def estimate_host_failure_rates(docs: DataFrame) -> DataFrame:
    """Return the posterior mean rate of `failed` rows for each non-null `host`."""
    rate = F.col("n_failed") / F.col("n_docs")
    counts = (
        docs.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed"))
    )
    # Weight hosts equally in the moments so that the largest does not dominate the prior.
    hosts, moments = materialise_with_metrics(
        counts,
        mean=F.avg(rate),
        variance=F.var_pop(rate),
        noise=F.avg(1 / F.col("n_docs")),
    )
    alpha, beta = fit_beta_prior(
        **{name: value or 0.0 for name, value in moments.items()}
    )
    posterior = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    return hosts.withColumn("host_failure_rate", F.round(posterior, 9))


def fit_beta_prior(mean: float, variance: float, noise: float) -> tuple[float, float]:
    """Estimate alpha and beta of a beta-binomial model by the method of moments.

    `mean` and `variance` describe the hosts' observed rates, and `noise` is the mean reciprocal of
    their document counts. Only variance not explained by sampling weakens the prior.
    """
    min_strength, max_strength = _PRIOR_STRENGTHS
    bernoulli_var = mean * (1 - mean)
    excess_var = variance - bernoulli_var * noise
    strength = (
        bernoulli_var * (1 - noise) / excess_var - 1
        if excess_var > 1e-12
        else max_strength
    )
    strength = min(max(strength, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength


def _with_repeated_words(docs: DataFrame) -> DataFrame:
    """Add the positions in `words` covered by a repeated n-gram, without a shuffle.

    Sorting integers is much cheaper than sorting strings, so each n-gram's hash and position are
    first packed into one integer and sorted. Only n-grams that share a hash are compared as text.
    """

    def get_ngram_words(start: Column) -> list[Column]:
        return [F.get("words", start + offset) for offset in range(_WINDOW_WORDS)]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return F.shiftleft(
            F.hash(*get_ngram_words(start)).cast("bigint"), 32
        ).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram_words(start)).alias("key"), start.alias("start")
        )

    def find_adjacent_duplicates(sorted_col: str, key) -> Column:
        return F.filter(
            sorted_col,
            lambda item, i: (key(F.get(sorted_col, i - 1)) == key(item))
            | (key(F.get(sorted_col, i + 1)) == key(item)),
        )

    ngram_slots = F.array_repeat(F.lit(0), F.size("words") - (_WINDOW_WORDS - 1))
    candidates = find_adjacent_duplicates(
        "hashed", lambda packed: F.shiftright(packed, 32)
    )
    repeated_ngrams = find_adjacent_duplicates("spelt", lambda ngram: ngram["key"])
    covered_positions = F.transform(
        repeated_ngrams,
        lambda ngram: F.sequence(ngram["start"], ngram["start"] + (_WINDOW_WORDS - 1)),
    )
    return (
        docs.withColumn(
            "hashed", F.sort_array(F.transform(ngram_slots, pack_hash_and_start))
        )
        .withColumn("spelt", F.sort_array(F.transform(candidates, unpack_ngram)))
        .withColumn("repeated_words", F.array_distinct(F.flatten(covered_positions)))
    )
