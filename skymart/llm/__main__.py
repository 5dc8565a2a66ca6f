"""Apply one corpus operator to its table and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from skymart.llm import queries
from skymart.session import build_session
from skymart.sources.tables import write_table

JOBS = (
    queries.page_verdicts,
    queries.page_texts,
    queries.document_languages,
    queries.toxicity_scores,
    queries.document_licenses,
    queries.simhash_groups,
    queries.document_sketches,
    queries.embedding_neighbours,
    queries.source_mix,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="skymart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "data",
            help="folder with a <table>.parquet file or folder for each input table",
        )
        subparser.add_argument("output", help="folder to create")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    write_table(args.job(build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
