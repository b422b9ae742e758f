"""Run a corpus query on a data folder and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from viatico.llm import queries
from viatico.session import build_session

_QUERIES = [
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.similar_documents,
    queries.token_round_trip,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.license_notices,
    queries.toxicity_scores,
    queries.url_verdicts,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m viatico.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).replace("%", "%%")
        )
        subparser.add_argument(
            "--data", required=True, help="the folder with the tables; it is only read"
        )
        subparser.add_argument(
            "--out", required=True, help="where the result goes; it must not exist yet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.out)


if __name__ == "__main__":
    main()
