"""Run one of the corpus operators with its production parameters, and write its result as Parquet."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from skyledger.llm.queries import QUERIES
from skyledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries = {query.__name__: query for query in QUERIES}
    epilog = "\n".join(f"{name:27}{query.__doc__}" for name, query in queries.items())
    parser = ArgumentParser(
        "skyledger.llm",
        None,
        __doc__,
        epilog,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "name", choices=list(queries), metavar="name", help="one of those listed below"
    )
    parser.add_argument(
        "data_dir",
        help="folder with a <table>.parquet for each table that the query reads",
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    queries[args.name](build_session(args.master), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
