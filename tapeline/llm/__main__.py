"""Run a text query over a corpus folder and write its result as Parquet."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tapeline.errors import TapelineError
from tapeline.llm import queries
from tapeline.scratch import scratch_scope
from tapeline.session import build_session

QUERIES = (
    queries.document_quality,
    queries.toxicity_scores,
    queries.common_line_removal,
    queries.near_duplicate_groups,
    queries.byte_pair_round_trip,
    queries.document_fingerprints,
    queries.chat_windows,
    queries.packed_documents,
    queries.training_sequences,
    queries.page_verdicts,
    queries.web_archive_round_trip,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one query and return the exit status."""
    parser = argparse.ArgumentParser(prog="tapeline.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        command.add_argument("corpus", help="folder of <table>.parquet tables")
        command.add_argument("output", help="new folder for the result")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    try:
        with scratch_scope():
            args.query(
                SparkSession.getActiveSession() or build_session(), args.corpus
            ).write.parquet(args.output)
    except TapelineError as error:
        print(f"tapeline: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
