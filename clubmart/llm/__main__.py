"""Run one corpus query and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clubmart.llm import queries
from clubmart.session import build_session, scratch_space

QUERIES = (
    queries.predicted_languages,
    queries.quality_scores,
    queries.likelihood_scores,
    queries.simhash_components,
    queries.repeat_removals,
    queries.embedding_components,
    queries.nearest_neighbours,
    queries.secret_findings,
    queries.source_mix,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(prog="clubmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("--data", required=True, help="folder of corpus tables")
        subparser.add_argument("--out", required=True, help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_space(spark):
        args.query(spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
