"""Apply one training-data operator to a folder of tables and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chronoledger.llm.queries import QUERIES
from chronoledger.sources.scratch import scratch_scope


@scratch_scope()
def main(arguments: Sequence[str] | None = None) -> None:
    """Run a query, validating the arguments before Spark starts."""
    queries = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="chronoledger.llm", description=__doc__)
    parser.add_argument("name", choices=queries)
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(arguments)
    spark = SparkSession.builder.appName(parser.prog).getOrCreate()
    queries[args.name](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
