"""Language identification that combines text likelihoods with page metadata.

    P(language | page) ~ P(text | language) * P(declared | language) * P(language | host)

The last two factors are estimated from the input corpus, using each text's likelihoods as soft
votes. A declared language is therefore weighted by how reliable that declaration is in the corpus.
Priors are smoothed hierarchically: host towards domain, domain towards top-level domain (TLD), and
TLD towards the whole corpus. A country-code TLD is initially biased towards that country's
language. Each level excludes the votes of the level below it to avoid double counting.

The text likelihood dominates for long texts, while metadata resolves short or ambiguous ones.
"""

import html
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    element_at,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from linewatch.llm.batches import iter_values
from linewatch.llm.columns import (
    ROW,
    ascii_lower,
    unpack_row,
    url_host,
    to_utf8_bytes,
    pack_row,
)
from linewatch.llm.trigram_model import UNDETERMINED, TrigramModel
from linewatch.operators.lookup import join_aggregate
from linewatch.sources.scratch import materialize, materialize_all

# Country-code TLDs associated with each language.
SUFFIXES = {
    "de": ["at", "de", "li"],
    "en": ["au", "ie", "nz", "uk", "us"],
    "es": ["ar", "cl", "es", "mx", "pe", "uy", "ve"],
    "fr": ["fr", "mc", "sn"],
    "it": ["it", "sm"],
    "ja": ["jp"],
    "ko": ["kr"],
    "nl": ["nl"],
    "pl": ["pl"],
    "pt": ["br", "pt"],
    "ru": ["ru"],
    "sv": ["se"],
    "tr": ["tr"],
    "zh": ["cn", "tw"],
}

# Strength of the Dirichlet prior, as a pseudocount of texts.
_PRIOR_TEXTS = 5.0
# Prior odds multiplier for the language suggested by a declaration or TLD; corpus votes can
# outweigh it.
_HINT_ODDS = 20.0

_RESULT_COLUMNS = ("host", "declared", "text_language", "language", "confidence")

_LANGUAGE_CODE_PATTERN = r"""\s*+=\s*+["']?\s*+([a-z]{2,3})(?![a-z])"""
_DECLARATION_PATTERNS = (
    rf"(?i)<html\b[^<>]*?[\s:]lang{_LANGUAGE_CODE_PATTERN}",
    rf"(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?\scontent{_LANGUAGE_CODE_PATTERN}",
)
_BOILERPLATE_PATTERN = re.compile(
    r"<(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*+>",
    re.IGNORECASE | re.DOTALL,
)
_USER_AND_PORT = r"^.*@|\.?(:\d*)?$"
_DOMAIN = r"(?<![^.])[^.]++(\.(ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]++)?$"
_SUFFIX = r"\.([^.]++)$"


def identify_pages(pages: DataFrame, model: TrigramModel) -> DataFrame:
    """Predict the `language` and its `confidence` for each row of `page_id`, `url` and `html`.

    The output also includes the `host`, the `declared` language and `text_language`, the
    prediction from the text alone. Scripts, menus and footers are stripped from the text.

    Pages without letters, including null or empty ones, are `UNDETERMINED` with confidence 0.
    Pages without a URL share one host, and a missing declaration adds no evidence. Pages are not
    truncated. Ties are broken alphabetically. Duplicate rows each vote and each produce an output
    row. Other columns are ignored, and empty input yields empty output.
    """
    declared_codes = (
        nullif(regexp_extract("html", pattern, 1), lit(""))
        for pattern in _DECLARATION_PATTERNS
    )
    evidence = pages.select(
        struct("page_id").alias(ROW),
        regexp_replace(url_host("url"), _USER_AND_PORT, "").alias("host"),
        ascii_lower(coalesce(*declared_codes)).alias("declared"),
        _language_likelihoods("html", model, _extract_text).alias("own"),
    )
    return unpack_row(_combine_evidence(evidence, model.languages), *_RESULT_COLUMNS)


def identify_documents(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """Predict the language for each row of `doc_id`, `text` and `source`.

    Behaves like `identify_pages`, including edge cases. Documents have no declared language, and
    `source` is used as the host.
    """
    return unpack_row(
        _classify_documents(docs, struct("doc_id").alias(ROW), model), *_RESULT_COLUMNS
    )


def filter_by_language(
    docs: DataFrame,
    model: TrigramModel,
    languages: list[str] | None = None,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Keep the rows that `identify_documents` confidently assigns to one of `languages`.

    `languages` defaults to all that the model supports. Texts without letters are always dropped.
    Rows are returned unchanged, preserving duplicates and all columns regardless of their names.

    Only hashes and likelihoods are materialized and joined to the source priors, never the texts.
    Instead, the input is scanned a second time and anti-joined against the rejected hashes.
    """
    is_target_language = col("language").isin(
        model.languages[:-1] if languages is None else languages
    )
    is_confident = col("confidence") >= min_confidence
    fingerprint = struct(*map(xxhash64, ("doc_id", "text", "source"))).alias("identity")
    classified = _classify_documents(docs, fingerprint, model)
    rejected = materialize(
        classified.where(~(is_target_language & is_confident))
        .select("identity")
        .distinct()
    )
    return unpack_row(
        docs.select(pack_row(), fingerprint).join(rejected, "identity", "left_anti")
    )


def _classify_documents(
    docs: DataFrame, passthrough_col: Column, model: TrigramModel
) -> DataFrame:
    evidence = docs.select(
        passthrough_col,
        coalesce("source", lit("")).alias("host"),
        lit(None).cast("string").alias("declared"),
        _language_likelihoods("text", model, str).alias("own"),
    )
    return _combine_evidence(evidence, model.languages)


def _extract_text(markup: str) -> str:
    return html.unescape(_BOILERPLATE_PATTERN.sub(" ", markup))


def _language_likelihoods(
    content_col: str, model: TrigramModel, extract_text: Callable[[str], str]
) -> Column:
    @arrow_udf("array<double>")
    def compute_likelihoods(contents: pa.Array) -> pa.Array:
        texts = (
            extract_text(raw.decode(errors="replace")) for raw in iter_values(contents)
        )
        return pa.array(
            [model.likelihoods(text) for text in texts], pa.list_(pa.float64())
        )

    return compute_likelihoods(to_utf8_bytes(content_col))


def _combine_evidence(evidence: DataFrame, languages: list[str]) -> DataFrame:
    """Add language predictions to rows of `host`, `declared` and text likelihoods (`own`)."""
    evidence = materialize(evidence)
    votes_df = evidence.where(col("own").isNotNull()).withColumnRenamed("own", "votes")
    hosts, declarations = materialize_all(
        _aggregate_votes(votes_df, "host", languages),
        _aggregate_votes(votes_df, "declared", languages),
    )
    smoothed_votes = [
        1 + (n or 0) for n in hosts.agg(_sum_votes("host_votes", languages)).first()[0]
    ]
    corpus_prior = lit([n / sum(smoothed_votes) for n in smoothed_votes])

    # Safe to broadcast: language codes have two or three letters, so there are fewer than 20,000.
    joined = evidence.join(broadcast(declarations), "declared", "left")
    joined = joined.join(
        materialize(_site_priors(hosts, corpus_prior, languages)), "host", "left"
    )
    declared_prior = _apply_language_hint(
        corpus_prior, [col("declared") == language for language in languages]
    )
    declared_posterior = _dirichlet_smooth("declared_votes", "own", declared_prior)
    factors = (
        _dirichlet_smooth("host_votes", "own", col("site_prior")),
        # By Bayes' rule, this ratio is proportional to P(declared | language).
        zip_with(
            coalesce(declared_posterior, corpus_prior),
            corpus_prior,
            lambda posterior, prior: posterior / prior,
        ),
    )
    joint = col("own")
    for factor in factors:
        joint = zip_with(joint, factor, lambda a, b: a * b)

    def argmax_language(column: str) -> Column:
        position = array_position(column, array_max(column)).cast("int")
        return coalesce(element_at(lit(languages), position), lit(UNDETERMINED))

    return joined.withColumn("posterior", _normalize(joint)).withColumns(
        {
            "text_language": argmax_language("own"),
            "language": argmax_language("posterior"),
            "confidence": coalesce(array_max("posterior"), lit(0.0)),
        }
    )


def _site_priors(
    hosts: DataFrame, corpus_prior: Column, languages: list[str]
) -> DataFrame:
    """Return each host's votes and a prior estimated from its TLD and its domain's other hosts."""
    suffix = regexp_extract("domain", _SUFFIX, 1)
    hosts = hosts.withColumn("domain", regexp_extract("host", _DOMAIN, 0))
    hosts = hosts.withColumn("suffix", suffix)
    votes_df = hosts.withColumnRenamed("host_votes", "votes")
    for level in ("domain", "suffix"):
        hosts = join_aggregate(
            hosts, _aggregate_votes(votes_df, level, languages), level
        )
    suffix_hints = [
        col("suffix").isin(SUFFIXES.get(language, [])) for language in languages
    ]
    suffix_prior = _dirichlet_smooth(
        "suffix_votes", "domain_votes", _apply_language_hint(corpus_prior, suffix_hints)
    )
    domain_prior = _dirichlet_smooth("domain_votes", "host_votes", suffix_prior)
    return hosts.select("host", "host_votes", domain_prior.alias("site_prior"))


def _aggregate_votes(votes_df: DataFrame, key: str, languages: list[str]) -> DataFrame:
    return votes_df.groupBy(key).agg(
        _sum_votes("votes", languages).alias(f"{key}_votes")
    )


def _sum_votes(votes_col: str, languages: list[str]) -> Column:
    return array(*(F.sum(col(votes_col)[i]) for i in range(len(languages))))


def _dirichlet_smooth(votes_col: str, excluded_col: str, prior: Column) -> Column:
    """Return the Dirichlet posterior mean, given the votes in `votes_col` minus `excluded_col`."""
    remaining_votes = zip_with(
        votes_col,
        excluded_col,
        lambda total, excluded: greatest(total - excluded, lit(0.0)),
    )
    return _normalize(
        zip_with(
            remaining_votes, prior, lambda count, prob: count + _PRIOR_TEXTS * prob
        )
    )


def _apply_language_hint(prior: Column, hints: list[Column]) -> Column:
    odds = array(*(when(hint, _HINT_ODDS).otherwise(1.0) for hint in hints))
    return _normalize(zip_with(prior, odds, lambda prob, factor: prob * factor))


def _normalize(weights: Column) -> Column:
    def to_probabilities(values: Column) -> Column:
        def divide_by_total(total: Column) -> Column:
            return transform(values, lambda weight: weight / total)

        return aggregate(
            values, lit(0.0), lambda acc, weight: acc + weight, divide_by_total
        )

    # Wrap the weights in a single-element array so they are evaluated once, not per reference.
    return transform(array(weights), to_probabilities)[0]
