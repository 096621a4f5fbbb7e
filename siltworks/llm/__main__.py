"""Run a built-in corpus job on a directory of tables and show the result, optionally writing it to Parquet."""

import argparse

from siltworks.llm import queries
from siltworks.session import build_session
from siltworks.sources.tables import store_table

JOBS = (
    queries.document_quality,
    queries.url_verdicts,
    queries.document_shards,
    queries.source_mix,
    queries.near_duplicates,
    queries.packed_sequences,
    queries.deduplicated_lines,
    queries.exact_duplicates,
    queries.nearest_embeddings,
    queries.toxicity_grades,
)


def main() -> None:
    """Run the job specified on the command line."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="siltworks.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--data", required=True)
    parser.add_argument("--output")
    args = parser.parse_args()
    result = jobs[args.job](build_session(), args.data)
    (store_table(result, args.output) if args.output else result).show()


if __name__ == "__main__":
    main()
