"""CLI for the text jobs: ``python -m lumaframe.llm JOB --tables FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from lumaframe.llm import jobs
from lumaframe.location import Location
from lumaframe.runtime import start_session
from lumaframe.sources.tables import overwrite_table

JOBS = [
    jobs.extract_pages,
    jobs.identify_languages,
    jobs.score_toxicity,
    jobs.dedup_documents,
    jobs.dedup_lines,
    jobs.link_near_duplicates,
    jobs.find_benchmark_overlap,
    jobs.format_conversations,
    jobs.audit_conversations,
    jobs.export_token_ids,
    jobs.pack_documents,
    jobs.search_documents,
    jobs.mix_documents,
    jobs.whiten_embeddings,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lumaframe.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.add_argument(
            "--tables", required=True, help="folder of Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for result.parquet"
        )
        subparser.set_defaults(job=job)

    args = parser.parse_args(argv)
    spark = start_session(args.job.__name__)
    output_dir = Location.resolve(spark, args.output)
    job_kwargs = (
        {"output": output_dir}
        if "output" in inspect.signature(args.job).parameters
        else {}
    )
    overwrite_table(
        args.job(spark, args.tables, **job_kwargs), output_dir, "result"
    ).show(truncate=40)


if __name__ == "__main__":
    main()
