"""Run one corpus job and write its result as Parquet: `python -m assaylake.llm JOB --data-dir D --output-dir O`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from assaylake.llm import queries
from assaylake.session import build_session

JOBS = (
    queries.document_languages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.piece_encodings,
    queries.token_length_histogram,
    queries.packed_sequences,
    queries.balanced_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="assaylake.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument(
            "--data-dir", required=True, help="folder with documents.parquet"
        )
        subparser.add_argument(
            "--output-dir", required=True, help="new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
