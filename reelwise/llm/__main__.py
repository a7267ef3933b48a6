"""Command-line interface: ``python -m reelwise.llm JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from reelwise.llm import cleaning, queries, warc
from reelwise.session import build_session

_QUERIES = (
    queries.simhash_groups,
    queries.quality_verdicts,
    queries.packed_pieces,
    queries.page_main_texts,
    queries.secret_findings,
    queries.benchmark_overlap,
    queries.personal_data_findings,
    queries.deduplicated_lines,
    queries.predicted_languages,
    cleaning.good_documents,
    cleaning.masked_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and write its result as Parquet, or normalise a directory of WARC archives."""
    parser = argparse.ArgumentParser(
        prog="reelwise.llm", description="Training-data jobs."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in (*_QUERIES, warc.normalise_archives):
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument(
            "--input", required=True, help="folder of tables or of archives"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = build_session(f"reelwise {args.job.__name__}")
    if args.job is warc.normalise_archives:
        archives = warc.list_archives(spark, args.input)
        report_df = warc.normalise_archives(archives, f"{args.output}/archives")
        report_df.write.parquet(f"{args.output}/report")
    else:
        args.job(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
