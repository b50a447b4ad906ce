"""Directory listing for any file system that Spark is configured to use."""

from pyspark.sql import SparkSession


def list_file_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted base names of the entries in ``directory`` that match a glob pattern."""
    context = spark.sparkContext
    glob = context._jvm.org.apache.hadoop.fs.Path(f"{directory}/{pattern}")
    matches = (
        glob.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(glob) or []
    )
    return sorted(status.getPath().getName() for status in matches)
