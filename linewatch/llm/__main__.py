"""`python -m linewatch.llm QUERY DATA_DIR OUTPUT_DIR` runs one query and writes its result."""

import argparse
from collections.abc import Sequence

from linewatch.llm import queries
from linewatch.session import session_builder
from linewatch.sources.parquet import write_table

QUERIES = {
    query.__name__: query
    for query in (
        queries.simhash_groups,
        queries.exact_top_matches,
        queries.url_verdicts,
        queries.approximate_neighbours,
        queries.text_languages,
        queries.document_token_counts,
        queries.packed_sequences,
        queries.language_model_scores,
        queries.sentence_piece_digests,
        queries.source_mix,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="linewatch.llm", description="Prepare a text corpus."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "data_dir", help="the folder of documents, pages and embeddings"
    )
    parser.add_argument("output_dir", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = session_builder(f"linewatch {args.query}").getOrCreate()
    write_table(QUERIES[args.query](spark, args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()
