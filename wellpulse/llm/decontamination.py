"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of positional word shingles. A document contains the
window if a span of the same length matches enough shingles at the same positions. Any such span
must include a shingle from the window's *prefix*: its k + 1 rarest shingles in the corpus, where
k is the number of mismatches allowed.

Only prefix shingles are joined with document shingles. Each match determines the window's
alignment. Length and position filters discard alignments outside the document, and the remaining
candidates are verified word by word. A small benchmark is indexed in full and broadcast, so
document text is never shuffled. For a larger one, windows and prefixes are Spark tables, and a
join pairs each document with its candidate windows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellpulse.llm.arrays import (
    HashSet,
    build_list_array,
    merge_spans,
    lengths_to_offsets,
    lengths_to_segment_ids,
    slice_by_weight,
    concat_ranges,
    build_span_lists,
    window_hashes,
)
from wellpulse.llm.frames import (
    SPANS,
    covered,
    materialize_lookup,
    materialise,
    count_text_bytes,
    select_texts,
    broadcast_with_code,
)
from wellpulse.llm.parcels import count_keys
from wellpulse.llm.tokens import ALPHANUMERIC, Words, split_batches

SHINGLE_WORDS = 3
ROWS_PER_STEP = 2**16
# Size of the Bloom filter that drops most non-matching shingles before a join.
BLOOM_FILTER_BITS = 2**26
HITS_SCHEMA = (
    f"doc_id long, text_hash long, n_words long, hits {SPANS}, items array<string>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    containment: float = 1.0,
    min_hit_share: float = 0.05,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Find the word spans in each document that match a window of a benchmark item.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. It
    matches when the fraction of matching shingles is at least ``containment``. Words are runs of
    ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. A benchmark with up
    to ``block_bytes`` of text is collected and broadcast; a larger one is joined, with the same
    result.

    Returns ``doc_id``, a ``text_hash`` that distinguishes rows with the same id, ``n_words``,
    ``hits`` (maximal spans of word positions), the sorted matching ``items``, ``n_hit``, and
    ``contaminated``, which is true if there are hits covering at least ``min_hit_share`` of the
    words.

    Null texts are treated as empty. Rows are deduplicated by id and text, even if the id is null.
    An item with a null id produces hits but is omitted from ``items``. An empty benchmark produces
    no hits, an empty corpus produces no rows, and other columns are ignored. Texts are never
    truncated.
    """
    if window < 1 or not 0 < containment <= 1:
        raise ValueError(
            "A window needs a word, and containment must be above 0 and at most 1"
        )
    texts = select_texts(documents)
    items = benchmark.select(
        *(F.col(name).cast("string") for name in ("item_id", "text"))
    )
    find_hits = (
        _find_hits_by_broadcast
        if count_text_bytes(items) <= block_bytes
        else _find_hits_by_join
    )
    hit_share = F.try_divide("n_hit", "n_words")
    return (
        find_hits(texts, items, window, containment)
        .withColumn("items", F.sort_array(F.array_distinct("items")))
        .distinct()
        .withColumn("n_hit", covered("hits"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (hit_share >= min_hit_share))
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop contaminated rows, keeping all columns. Rows that share an id are checked separately."""
    contaminated = find_contamination(documents, benchmark, **options).filter(
        "contaminated"
    )
    excluded_keys = materialize_lookup(contaminated.select("doc_id", "text_hash"))
    same_id = documents["doc_id"].cast("long").eqNullSafe(excluded_keys["doc_id"])
    same_text = (
        F.xxhash64(documents["text"].cast("string")) == excluded_keys["text_hash"]
    )
    return documents.join(excluded_keys, same_id & same_text, "left_anti")


class WindowIndex:
    """An inverted index from prefix shingles to the distinct windows of benchmark items."""

    def __init__(self, items: pa.Table, window: int, containment: float):
        self.item_ids = items["item_id"].combine_chunks()
        self.words = Words.of(items["text"], ALPHANUMERIC)
        sizes = np.minimum(self.words.counts, window)
        window_counts = np.where(sizes > 0, self.words.counts - sizes + 1, 0)
        item_rows = lengths_to_segment_ids(window_counts)
        starts = concat_ranges(self.words.offsets[:-1], window_counts)
        window_ids = (
            self.words.cut(starts, starts + sizes[item_rows])
            .dictionary_encode()
            .indices
        )
        _, first_indices, counts = np.unique(
            window_ids.to_numpy(), return_index=True, return_counts=True
        )
        self.items = item_rows[np.argsort(window_ids.to_numpy())]
        self.item_offsets = lengths_to_offsets(counts)

        self.starts = starts[first_indices]
        self.sizes = sizes[item_rows[first_indices]]
        self.widths = np.unique(self._width(self.sizes)).tolist()
        self.needed = np.ceil(
            np.round(containment * self._shingle_count(self.sizes), 9)
        ).clip(1)

    def shingles(self) -> HashSet:
        """Return the distinct shingle hashes across all windows."""
        hash_chunks = [
            np.unique(shingles) for _, _, shingles in self._positional_shingles()
        ]
        return HashSet(np.concatenate([np.empty(0, np.uint64), *hash_chunks]))

    def window_rows(self) -> pa.RecordBatch:
        """Return an (``item_id``, ``text``) row for each occurrence of a window in an item."""
        texts = self.words.cut(self.starts, self.starts + self.sizes)
        texts = texts.take(lengths_to_segment_ids(np.diff(self.item_offsets)))
        return pa.record_batch(
            {"item_id": self.item_ids.take(self.items), "text": texts}
        )

    def shingle_rows(self) -> Iterator[pa.RecordBatch]:
        """Yield each window's shingles and prefix size, with its first item id as ``window_id``."""
        prefix_sizes = (
            self._shingle_count(self.sizes) - self.needed.astype(np.int64) + 1
        )
        for windows, _, hashes in self._positional_shingles():
            ids = self.item_ids.take(self.items[self.item_offsets[windows]])
            columns = [ids, hashes.view(np.int64), prefix_sizes[windows]]
            yield pa.record_batch(columns, ["window_id", "shingle", "prefix_size"])

    def choose_prefixes(self, shingles: HashSet, frequencies: np.ndarray) -> None:
        """Index each window by its rarest shingles, given their corpus frequencies."""
        entries = [np.empty((3, 0), np.int64)]
        for windows, positions, hashes in self._positional_shingles():
            ranks = np.searchsorted(shingles.hashes, hashes)
            by_rarity = np.lexsort((ranks, frequencies[ranks], windows))
            max_mismatches = (
                self._shingle_count(self.sizes[windows]) - self.needed[windows]
            )
            entries.append(
                np.stack([ranks, windows, positions])[
                    :, by_rarity[positions <= max_mismatches]
                ]
            )
        entries = np.concatenate(entries, axis=1)
        ranks, self.entry_windows, self.entry_positions = entries[
            :, np.argsort(entries[0])
        ]
        ranks, entry_counts = np.unique(ranks, return_counts=True)
        self.prefixes, self.entry_offsets = HashSet(
            shingles.hashes[ranks]
        ), lengths_to_offsets(entry_counts)

    def hits(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Match a batch against the index and return one ``HITS_SCHEMA`` row per document."""
        words = Words.of(batch["text"], ALPHANUMERIC)
        spans = [np.empty((3, 0), np.int64)]
        pairs = [np.empty(0, np.int64)]
        for rows, starts, windows in self._occurrences(words):
            spans.append(
                np.stack(merge_spans(rows, starts, starts + self.sizes[windows]))
            )
            pairs.append(np.unique(rows << 32 | windows))
        rows, windows = np.divmod(np.unique(np.concatenate(pairs)), 2**32)
        item_counts = self.item_offsets[windows + 1] - self.item_offsets[windows]
        items = self.items[concat_ranges(self.item_offsets[windows], item_counts)]
        rows, items = np.divmod(
            np.unique(np.repeat(rows, item_counts) << 32 | items), 2**32
        )
        item_ids = self.item_ids.take(items)
        has_id = item_ids.is_valid().to_numpy(zero_copy_only=False)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_words": words.counts,
                "hits": build_span_lists(
                    *merge_spans(*np.concatenate(spans, axis=1)), len(batch)
                ),
                "items": build_list_array(
                    rows[has_id], item_ids.drop_null(), len(batch)
                ),
            }
        )

    def _occurrences(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the document row, start position and window of each match, in bounded chunks."""
        codes, lengths = words.codes(), words.counts
        for width in self.widths:
            positions, ranks = self.prefixes.find(window_hashes(codes, width))
            entry_counts = self.entry_offsets[ranks + 1] - self.entry_offsets[ranks]
            for chunk in slice_by_weight(entry_counts, ROWS_PER_STEP):
                entries = concat_ranges(
                    self.entry_offsets[ranks[chunk]], entry_counts[chunk]
                )
                matches = np.repeat(positions[chunk], entry_counts[chunk])
                rows = words.text_of(matches)
                windows = self.entry_windows[entries]
                starts = matches - self.entry_positions[entries] - words.offsets[rows]
                in_bounds = (starts >= 0) & (
                    starts <= lengths[rows] - self.sizes[windows]
                )
                rows = rows[in_bounds]
                starts = starts[in_bounds]
                windows = windows[in_bounds]
                contained = self._contained(
                    words, words.offsets[rows] + starts, windows
                )
                yield rows[contained], starts[contained], windows[contained]

    def _contained(
        self, words: Words, starts: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the windows with enough exact shingle matches at ``starts``."""
        sizes = self.sizes[windows]
        doc_words = words.strings().take(concat_ranges(starts, sizes))
        window_words = self.words.strings().take(
            concat_ranges(self.starts[windows], sizes)
        )
        mismatch_cumsum = lengths_to_offsets(
            pc.not_equal(doc_words, window_words).to_numpy(zero_copy_only=False)
        )
        counts = self._shingle_count(sizes)
        shingle_starts = concat_ranges(lengths_to_offsets(sizes)[:-1], counts)
        candidate_ids = lengths_to_segment_ids(counts)
        is_match = (
            mismatch_cumsum[shingle_starts + self._width(sizes)[candidate_ids]]
            == mismatch_cumsum[shingle_starts]
        )
        return (
            np.bincount(candidate_ids[is_match], minlength=len(windows))
            >= self.needed[windows]
        )

    def _positional_shingles(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each shingle's window, position within it and hash, in chunks of whole windows."""
        codes = self.words.codes()
        counts = self._shingle_count(self.sizes)
        for width in self.widths:
            hashes = window_hashes(codes, width)
            window_ids = np.flatnonzero(self._width(self.sizes) == width)
            for chunk in slice_by_weight(counts[window_ids], ROWS_PER_STEP):
                chunk_windows = window_ids[chunk]
                windows = np.repeat(chunk_windows, counts[chunk_windows])
                positions = concat_ranges(0, counts[chunk_windows])
                yield windows, positions, hashes[self.starts[windows] + positions]

    @staticmethod
    def _width(sizes: np.ndarray) -> np.ndarray:
        return np.minimum(sizes, SHINGLE_WORDS)

    @classmethod
    def _shingle_count(cls, sizes: np.ndarray) -> np.ndarray:
        return sizes - cls._width(sizes) + 1


def _find_hits_by_broadcast(
    texts: DataFrame, items: DataFrame, window: int, containment: float
) -> DataFrame:
    """Compute ``HITS_SCHEMA`` rows by broadcasting a single index of all items."""
    index = WindowIndex(items.distinct().toArrow(), window, containment)
    shingles, widths = index.shingles(), index.widths
    frequencies = count_keys(
        texts, lambda batch: _hash_shingles(batch, widths)[1], shingles
    )
    index.choose_prefixes(shingles, frequencies)
    broadcast_index = broadcast_with_code(texts.sparkSession, index)
    return texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        lambda batches: map(broadcast_index.value.hits, split_batches(batches)),
        HITS_SCHEMA,
    )


def _find_hits_by_join(
    texts: DataFrame, items: DataFrame, window: int, containment: float
) -> DataFrame:
    """Compute ``HITS_SCHEMA`` rows with a prefix join, so tasks index only candidate windows."""

    def extract_windows(batches):
        for batch in split_batches(batches):
            yield WindowIndex(pa.table(batch), window, containment).window_rows()

    def verify_candidates(batches):
        for batch in split_batches(batches):
            candidate_counts = (
                batch["candidates"].value_lengths().fill_null(0).to_numpy()
            )
            for rows in slice_by_weight(candidate_counts, ROWS_PER_STEP):
                yield _find_candidate_hits(batch[rows], window, containment)

    # Many items may share a window, so represent its item set by a digest until after matching.
    windows = materialise(
        items.mapInArrow(extract_windows, "item_id string, text binary")
        .groupBy("text")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
        .withColumn("digest", F.sha2(F.to_json("items"), 256))
        .withColumn("window_id", F.monotonically_increasing_id())
    )
    # Hash collisions on the join key only add candidates, which verification then rejects.
    keyed_texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    candidates = (
        _find_prefix_matches(keyed_texts, windows, window, containment)
        .join(windows, "window_id")
        .withColumnRenamed("digest", "item_id")
        .groupBy("key")
        .agg(F.collect_list(F.struct("item_id", "text")).alias("candidates"))
    )
    hits = (
        keyed_texts.join(candidates.hint("merge"), "key", "left")
        .withColumn("text_hash", F.xxhash64("text"))
        .mapInArrow(verify_candidates, HITS_SCHEMA)
    )
    return _resolve_item_sets(
        materialise(hits), windows.select("digest", "items").distinct()
    )


def _resolve_item_sets(hits: DataFrame, item_sets: DataFrame) -> DataFrame:
    """Replace the item set digests in ``HITS_SCHEMA`` rows with the corresponding item ids."""
    hits = hits.withColumn("row", F.struct("doc_id", "text_hash"))
    item_ids_by_row = (
        hits.select("row", F.explode(F.array_distinct("items")).alias("digest"))
        .join(item_sets, "digest")
        .select("row", F.explode("items").alias("item_id"))
        .groupBy("row")
        .agg(F.collect_set("item_id").alias("names"))
    )
    joined = hits.join(item_ids_by_row.hint("merge"), "row", "left")
    return joined.withColumn("items", F.coalesce("names", F.array())).drop(
        "row", "names"
    )


def _find_prefix_matches(
    texts: DataFrame, windows: DataFrame, window: int, containment: float
) -> DataFrame:
    """Return (``key``, ``window_id``) pairs where the text has a prefix shingle of the window."""

    def extract_shingles(batches):
        for batch in split_batches(batches):
            yield from WindowIndex(pa.table(batch), window, containment).shingle_rows()

    window_items = windows.select(F.col("window_id").alias("item_id"), "text")
    shingles = window_items.mapInArrow(
        extract_shingles, "window_id long, shingle long, prefix_size long"
    )
    width = F.least(
        F.regexp_count(F.col("text").cast("string"), F.lit(" ")), F.lit(SHINGLE_WORDS)
    )
    widths = [row[0] for row in windows.select(width).distinct().collect()]
    shingle_filter = _build_bloom_filter(shingles)

    def count_shingles(batches):
        for batch in split_batches(batches):
            hashes = _hash_shingles(batch, widths)[1].view(np.int64)
            unique_hashes, counts = np.unique(
                hashes[shingle_filter(hashes)], return_counts=True
            )
            yield pa.record_batch({"shingle": unique_hashes, "n": counts})

    counts = texts.select("text").mapInArrow(count_shingles, "shingle long, n long")
    by_rarity = Window.partitionBy("window_id").orderBy(
        F.asc_nulls_first("n"), "shingle"
    )
    prefixes = materialize_lookup(
        shingles.join(
            counts.groupBy("shingle").agg(F.sum("n").alias("n")), "shingle", "left"
        )
        .withColumn("rank", F.row_number().over(by_rarity))
        .filter("rank <= prefix_size AND n IS NOT NULL")
        .select("shingle", "window_id")
    )
    prefix_filter = _build_bloom_filter(prefixes)

    def probe_prefixes(batches):
        for batch in split_batches(batches):
            rows, hashes = _hash_shingles(batch, widths)
            hashes = hashes.view(np.int64)
            is_candidate = prefix_filter(hashes)
            pairs = pa.table(
                {
                    "key": batch["key"].take(rows[is_candidate]),
                    "shingle": hashes[is_candidate],
                }
            )
            distinct_pairs = pairs.group_by(
                ["key", "shingle"], use_threads=False
            ).aggregate([])
            yield from distinct_pairs.to_batches()

    probes = texts.mapInArrow(probe_prefixes, "key long, shingle long")
    return probes.join(prefixes, "shingle").select("key", "window_id").distinct()


def _find_candidate_hits(
    batch: pa.RecordBatch, window: int, containment: float
) -> pa.RecordBatch:
    """Verify the batch's ``candidates`` and return one ``HITS_SCHEMA`` row per document."""
    candidates = pa.Table.from_struct_array(batch["candidates"].flatten())
    distinct_candidates = candidates.group_by(
        ["item_id", "text"], use_threads=False
    ).aggregate([])
    index = WindowIndex(distinct_candidates, window, containment)
    shingles = index.shingles()
    _, ranks = shingles.find(_hash_shingles(batch, index.widths)[1])
    index.choose_prefixes(shingles, np.bincount(ranks, minlength=len(shingles)))
    return index.hits(batch)


def _hash_shingles(
    batch: pa.RecordBatch, widths: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every shingle of the given widths in the batch's texts."""
    words = Words.of(batch["text"], ALPHANUMERIC)
    codes = words.codes()
    rows = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    for width in widths:
        rows.append(lengths_to_segment_ids(np.maximum(words.counts - width + 1, 0)))
        hashes.append(window_hashes(codes, width)[words.window_starts(width)])
    return np.concatenate(rows), np.concatenate(hashes)


def _build_bloom_filter(df: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Return a fixed-size Bloom filter predicate for ``shingle``. False positives are possible."""
    word_index = F.shiftright(F.col("shingle").bitwiseAND(BLOOM_FILTER_BITS - 1), 6)
    bitmap_words = (
        df.groupBy(word_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(shingle & 63)))"))
        .toArrow()
    )
    bitmap = np.zeros(BLOOM_FILTER_BITS // 64, np.int64)
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    broadcast_bitmap = broadcast_with_code(df.sparkSession, bitmap)
    return (
        lambda hashes: (
            broadcast_bitmap.value[(hashes & (BLOOM_FILTER_BITS - 1)) >> 6]
            >> (hashes & 63)
        )
        & 1
        == 1
    )
