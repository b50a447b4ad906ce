"""Commands to list the built-in queries and run one by name."""

import inspect

from pyspark.sql import SparkSession

from wellpulse.queries import catalog

QUERIES = catalog()


def list_queries():
    """List the built-in queries."""
    width = max(map(len, QUERIES))
    for name, query_fn in QUERIES.items():
        print(f"{name:{width}}  {inspect.getdoc(query_fn).splitlines()[0]}")


def query(
    spark: SparkSession,
    name: str,
    input_dir: str,
    output_dir: str | None = None,
    api_key: str | None = None,
):
    """Run a built-in query and preview the result or write it to a new Parquet directory."""
    query_fn = QUERIES[name]
    pass_api_key = api_key and "api_key" in inspect.signature(query_fn).parameters
    result_df = query_fn(
        spark, input_dir, **({"api_key": api_key} if pass_api_key else {})
    )
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=60)


COMMANDS = (list_queries, query)
