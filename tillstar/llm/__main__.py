"""Command-line entry point for the corpus jobs: `python -m tillstar.llm --help`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tillstar.llm import jobs
from tillstar.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.extract_main_text,
        jobs.score_quality,
        jobs.score_toxicity,
        jobs.simhash_groups,
        jobs.embedding_groups,
        jobs.nearest_embeddings,
        jobs.pseudonymize_documents,
        jobs.mix_languages,
        jobs.sentencepiece_round_trip,
        jobs.write_token_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tillstar.llm",
        description="Run one corpus job over a folder of Parquet tables.",
        epilog="\n".join(
            f"{name:26} {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("data")
    parser.add_argument(
        "output", help="a new folder for the result; token shards go to <output>-tokens"
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with so many cores"
    )
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    options = (
        {"folder": f"{args.output.rstrip('/')}-tokens"}
        if job is jobs.write_token_shards
        else {}
    )
    job(build_session(args.cores), args.data, **options).write.parquet(args.output)


if __name__ == "__main__":
    main()
