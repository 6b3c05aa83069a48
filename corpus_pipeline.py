"""From raw documents to the token ids of a training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes a SparkSession, the previous stage's output and the input table directory. Its
output is written before the next stage starts, so losing an executor only reruns that executor's
tasks. Every stage except the last preserves its input columns, regardless of their names. Texts
are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linewatch.llm import mixing, queries
from linewatch.llm.columns import unpack_row, pack_row
from linewatch.llm.language_id import filter_by_language
from linewatch.llm.simhash import drop_near_duplicates
from linewatch.llm.trigram_model import train_trigram_model
from linewatch.session import session_builder
from linewatch.sources.parquet import write_table
from linewatch.sources.scratch import create_scratch_folder, scratch_scope


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages labeled in `lang`.

    Labels are only used to train the model and may be null. Texts are dropped if they are null,
    contain no letters, match no known language, are too ambiguous or tie between two languages.
    Duplicate rows and rows with a null id or source get no special treatment.
    """
    return filter_by_language(docs, train_trigram_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id per near-duplicate group.

    Null and empty texts form one group. Null ids sort last, and a hash breaks ties on id.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mixing plan. Copies keep the original id.

    Null is treated as its own source. Null and empty texts add nothing to a source's size but are
    sampled at its rate. Duplicate rows are counted separately and get the same number of copies.
    """
    plan = queries.standard_mix_plan(mixing.source_sizes(docs))
    packed_docs = docs.select(pack_row(), "source", mixing.document_key().alias("key"))
    return unpack_row(mixing.mix(packed_docs, plan, key=col("key")))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with checksums of the ids and the decoded text.

    Null and empty texts produce no tokens. Duplicate rows and rows with a null id are preserved.
    """
    return queries.encode_with_digests(docs)


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output.

    Each stage writes to its own subdirectory of `output_dir`, which defaults to a scratch folder.
    """
    base_dir = output_dir or create_scratch_folder(spark)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the table of each stage")
    args = parser.parse_args()
    run(
        session_builder("corpus pipeline").getOrCreate(), args.data_dir, args.output_dir
    )


if __name__ == "__main__":
    main()
