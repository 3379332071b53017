"""Apply one corpus operator to a data directory and write the result as a new table version."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tablesmith.llm import queries
from tablesmith.session import build_session
from tablesmith.sources.outputs import OutputFolder

QUERIES = (
    queries.page_articles,
    queries.toxicity_scores,
    queries.document_languages,
    queries.licence_findings,
    queries.simhash_groups,
    queries.document_fingerprints,
    queries.source_mix,
    queries.bpe_round_trip,
    queries.warc_round_trip,
    queries.nearest_embeddings,
    queries.conversation_trie,
    queries.embedding_groups,
    queries.benchmark_matches,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m tablesmith.llm", description=__doc__
    )
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = build_session(f"tablesmith {args.name}")
    OutputFolder(spark, args.output).write_table(
        args.name, queries_by_name[args.name](spark, args.data_dir)
    )


if __name__ == "__main__":
    main()
