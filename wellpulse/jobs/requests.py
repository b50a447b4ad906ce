"""Jobs that build requests, per-process metrics and exposition documents from the raw log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpulse.operators.spans import day_span
from wellpulse.plans.instrumentation import exposition_lines, final_series
from wellpulse.plans.requests import normalize_requests, extract_requests
from wellpulse.sources.merges import (
    get_overlapping_partitions,
    write_revisions,
    write_revisions_for_keys,
)
from wellpulse.sources.store import DayPartitioner, Store, Table

REQUESTS = Table(
    "requests",
    """request_id bigint, ts timestamp, instance string, method string, endpoint string,
    status_code string, is_error boolean, latency_s double, caller_id bigint""",
    ("request_id", "ts"),
    DayPartitioner("ts"),
    ("ts",),
    revisable=True,
)
METRICS = Table(
    "process_metrics",
    """instance string, process_start timestamp, metric string, method string, endpoint string,
    status_code string, le double, value double""",
    ("instance", "process_start", "metric", "method", "endpoint", "status_code", "le"),
    revisable=True,
)
EXPOSITION_LINES = Table(
    "exposition_lines",
    "instance string, line_no int, line string",
    ("instance", "line_no"),
    revisable=True,
)
EXPOSITION_DOCUMENTS = Table("exposition_documents", "line string", (), format="text")
EXPOSITION_INDEX = Table(
    "exposition_index", "instance string, document string", ["instance"], revisable=True
)


def store_requests(store: Store, log: DataFrame, day: date | None = None) -> None:
    """Upsert requests from the log, or overwrite a single UTC ``day`` if one is given."""
    if day is None:
        write_revisions_for_keys(
            store,
            REQUESTS,
            normalize_requests(extract_requests(log)),
            log,
            REQUESTS.key,
        )
    else:
        requests = normalize_requests(
            extract_requests(log.filter(day_span(day).covers("ts")))
        )
        write_revisions(
            store,
            REQUESTS,
            requests,
            get_overlapping_partitions(store, REQUESTS, day_span(day)),
        )


def store_metrics(store: Store, log: DataFrame) -> None:
    """Overwrite the metrics table with each process's counters and histogram from the log."""
    write_revisions(store, METRICS, final_series(extract_requests(log)))


def export_metrics(store: Store, log: DataFrame) -> None:
    """Export each instance's /metrics response as a single text file in its own partition.

    Instance names may not be valid paths, so output is partitioned by ``document``, a digest of
    the instance and content. ``EXPOSITION_INDEX`` maps instances to digests. Documents that
    already exist are not rewritten.
    """
    write_revisions(
        store, EXPOSITION_LINES, exposition_lines(final_series(extract_requests(log)))
    )
    lines = store.read(EXPOSITION_LINES)
    content_hash = F.bit_xor(F.xxhash64("line_no", "line")).cast("string")
    index = lines.groupBy("instance").agg(
        F.sha2(F.concat_ws(" ", content_hash, "instance"), 256).alias("document")
    )
    documents = lines.join(
        _find_unwritten_documents(store, index), "instance"
    ).repartition("document")
    documents = documents.sortWithinPartitions("document", "line_no").select(
        "document", "line"
    )
    store.write(EXPOSITION_DOCUMENTS, documents, by="document")
    write_revisions(store, EXPOSITION_INDEX, index)


def _find_unwritten_documents(store: Store, index: DataFrame) -> DataFrame:
    if not store.has(EXPOSITION_DOCUMENTS):
        return index
    folder = store.folder(EXPOSITION_DOCUMENTS)
    files = store.spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    document = F.regexp_extract("path", r"document=(\w+)/[^/]+$", 1).alias("document")
    return index.join(files.select(document), "document", "left_anti")
