"""Queries that run the operators with production settings on a folder of Parquet tables.

- `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`
- `pages`: `page_id`, `url`, `html`
- `embeddings`: `vec_id`, `embedding`
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
)

from linewatch.concurrency import run_concurrently
from linewatch.llm import maxscore, mixing, packing, sentence_pieces, url_rules
from linewatch.llm.columns import word_count
from linewatch.llm.language_id import identify_documents, identify_pages
from linewatch.llm.lm_scoring import train_and_score
from linewatch.llm.neighbours import nearest_neighbours
from linewatch.llm.simhash import near_duplicate_groups
from linewatch.llm.token_counts import count_tokens
from linewatch.llm.tokenizer_files import resolve_tokenizer_path
from linewatch.llm.trigram_model import train_trigram_model
from linewatch.sources.scratch import materialize, create_scratch_folder

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

# Use every 20th vector as a query and retrieve its top 20 matches.
QUERY_SPACING = 20
HITS_PER_QUERY = 20
QUANTIZATION_SCALE = 64

SITE_RULES = [
    (url_rules.BLOCK, "net", "/"),
    (url_rules.ALLOW, "example.net", "/en/"),
    (url_rules.BLOCK, "example.com", "/de/"),
    (url_rules.ALLOW, "org", "/fr/"),
]

CONTEXT_TOKENS = 2048
COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"

FOLDS, HELD_OUT_FOLD = 7, 2

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SIZE = 1.5
MAX_REPEATS = 2


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def exact_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query vector's exact top-k matches by inner product over quantized embeddings."""
    vector = maxscore.quantize("embedding", QUANTIZATION_SCALE).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return maxscore.top_k(vectors, _query_vectors(vectors), HITS_PER_QUERY)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    sites = spark.createDataFrame(SITE_RULES, "action string, host string, path string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.apply_url_rules(pages, url_rules.site_rules(sites)).drop("url")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query vector's approximate nearest neighbours using a calibrated tree search."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", col("embedding").alias("vector"))
    return nearest_neighbours(vectors, _query_vectors(vectors), HITS_PER_QUERY)


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page; a row has either a `doc_id` or a `page_id`.

    The text model is trained on the documents' language labels.
    """
    docs = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages")
    model = train_trigram_model(docs)
    doc_languages, page_languages = run_concurrently(
        spark,
        lambda: identify_documents(docs, model),
        lambda: identify_pages(pages, model),
    )
    languages = doc_languages.unionByName(page_languages, allowMissingColumns=True)
    return languages.select("doc_id", *page_languages.columns)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into binary shards (in scratch space by default) and read them back."""
    docs = read_table(spark, data_dir, "documents")
    folder = output_dir or create_scratch_folder(spark)
    vocabulary = packing.Vocabulary.load(
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    packing.write_packed(docs, folder, vocabulary, CONTEXT_TOKENS)
    return packing.read_packed(spark, folder)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with one fold held out."""
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    _, scores = train_and_score(read_table(spark, data_dir, "documents"), held_out)
    return scores


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and checksums of its ids and decoded text."""
    return encode_with_digests(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, and its source's target."""
    docs = read_table(spark, data_dir, "documents").select(
        monotonically_increasing_id().alias("number"),
        mixing.document_key().alias("key"),
        "doc_id",
        "source",
        word_count("text").alias("size"),
    )
    docs = materialize(docs)
    plan = standard_mix_plan(mixing.source_sizes(docs, col("size")))
    copy_counts = mixing.mix(docs, plan, key=col("key")).groupBy("number").count()
    targets = plan.withColumnRenamed("source", "planned")
    sampled_words = col("size") * coalesce("count", lit(0))
    return (
        docs.join(copy_counts, "number", "left")
        .join(targets, col("source").eqNullSafe(col("planned")))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
            "rate",
        )
    )


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode documents to SentencePiece `ids`, with a count and SHA-256 of ids and decoded text."""
    encoded = sentence_pieces.encode(
        docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir), decoded=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def standard_mix_plan(source_sizes: DataFrame) -> DataFrame:
    """Compute the training mix's targets and sampling rates from the source sizes."""
    total = source_sizes.agg(F.sum("source_size")).first()[0] or 0
    weighted_sources = mixing.assign_weights_round_robin(source_sizes, SOURCE_WEIGHTS)
    return mixing.plan_mix(weighted_sources, MIX_SIZE * total, MAX_REPEATS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.where(col("vec_id") % QUERY_SPACING == 0)
