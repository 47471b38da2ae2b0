"""``python -m footfall.llm NAME DATA [--output FOLDER]``: run one corpus query."""

import argparse
from collections.abc import Sequence

from footfall.llm import queries
from footfall.session import get_session

QUERIES = (
    queries.dropout_pieces,
    queries.license_matches,
    queries.simhash_groups,
    queries.maxent_scores,
    queries.repeated_passages,
    queries.nearest_vectors,
    queries.page_texts,
    queries.quality_verdicts,
    queries.personal_data,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in the arguments and show or write its result."""
    parser = argparse.ArgumentParser(
        prog="footfall.llm", description="Corpus queries on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for query in QUERIES:
        sub = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        sub.set_defaults(query=query)
        sub.add_argument(
            "data", help="folder with the tables documents, embeddings and pages"
        )
        sub.add_argument("--output", help="new folder for the whole result, as Parquet")
    args = parser.parse_args(argv)
    result_df = args.query(get_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
