"""Run one corpus operator on a directory of tables: ``python -m reelwords.llm <query> --data ... --output ...``."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from reelwords.cli import discover_queries
from reelwords.llm import queries
from reelwords.session import build_session
from reelwords.sources.datasets import save_dataset
from reelwords.sources.folders import raise_if_exists


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query and atomically write its result as Parquet."""
    available_queries = discover_queries(queries)
    parser = ArgumentParser(
        prog="reelwords.llm",
        description="Prepare a text corpus for training language models.",
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in available_queries.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query",
        choices=available_queries,
        metavar="query",
        help="one of the queries below",
    )
    parser.add_argument("--data", required=True, help="folder of Parquet tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session()
    raise_if_exists(spark, args.output)
    save_dataset(available_queries[args.query](spark, args.data), args.output)


if __name__ == "__main__":
    main()
