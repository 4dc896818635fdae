"""Run a corpus job and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tallyveil.llm import jobs
from tallyveil.session import start_session

JOBS = (
    jobs.main_text,
    jobs.language_id,
    jobs.line_quality,
    jobs.toxicity_scores,
    jobs.line_dedup,
    jobs.near_duplicates,
    jobs.nearest_neighbours,
    jobs.source_mix,
    jobs.token_shards,
    jobs.length_batches,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m tallyveil.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("--sources", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    jobs_by_name[args.job](start_session(), args.sources).write.parquet(args.output)


if __name__ == "__main__":
    main()
