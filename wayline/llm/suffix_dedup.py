"""Remove repeated passages using a suffix array built by a distributed merge sort.

1. Sample the text to choose splitters that range-partition the suffixes.
2. Each task sorts the suffixes of a block of texts and emits one front-coded run per range.
   With many ranges, intermediate stages merge and repartition the runs to keep them long.
3. One task per range merges its runs with a loser tree, which also yields the longest common prefix (LCP)
   of adjacent suffixes, and derives the repeated spans from the LCP lengths.

Comparisons use raw bytes, never hashes. See `suffix_runs` for why a small subset of suffixes gives an exact result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
    zip_with,
)

from wayline.llm.arrays import pack, unpack
from wayline.llm.corpus import wrap_documents, select_keyed_texts, text_or_empty
from wayline.llm.exchange import (
    FAN_OUT,
    Exchange,
    ShuffleStage,
    iter_received_groups,
    cell,
)
from wayline.llm.suffix_runs import (
    SuffixBlock,
    SuffixOrder,
    merge_sorted_runs,
    find_repeated_spans_in_range,
)
from wayline.llm.tasks import (
    Batches,
    split_batches,
    make_batched_udf,
    map_batches,
    iter_rows,
    materialize_and_free_shuffle,
)
from wayline.operators.copies import split_by_candidate_keys
from wayline.operators.skew import skew_aware_join
from wayline.session import get_default_parallelism
from wayline.storage.scratch import save

MIN_REPEAT_BYTES = 200
RANGE_BYTES = 16 * 2**20

_SAMPLES_PER_RANGE = 48
# Caps the number of splitters, which are broadcast. Past this limit, each range gets larger.
_MAX_RANGES = 2**20
_SUFFIXES_PER_BLOCK = 100_000
_WINDOW_BATCH_SIZE = 2**16
_BLOCK_BYTES = 8 * 2**20

# Shuffle cell kinds: spans found locally within a block, and sorted runs.
_SPANS, _RUN = 0, 1
_SPAN_COLUMNS = ["id", "content", "start", "end"]
_EMPTY_SPANS_SQL = "cast(array() as array<struct<start: long, end: long>>)"


def find_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    range_bytes: int = RANGE_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return `row_key` and `spans` for documents containing a repeated substring of at least `min_bytes`.

    `spans` is a sorted list of the maximal byte ranges (`start`, exclusive `end`)
    that these substrings cover in the UTF-8 text. Occurrences may overlap or be in
    the same document, but never cross document boundaries. Each merge task
    processes the suffixes of about `range_bytes` of text.
    """
    if min_bytes < 1:
        raise ValueError("a repeat is at least one byte long")
    order = documents.sparkSession.sparkContext.broadcast(
        plan_suffix_ranges(documents, min_bytes, range_bytes)
    )
    # Sort the input so that a retried task builds the same blocks and emits the same runs.
    texts_df = select_keyed_texts(documents).select(
        "row_key.*", col("text").cast("binary")
    )
    texts_df = texts_df.sortWithinPartitions("id", "content")
    exchange = Exchange(order.value.ranges, fan_out)
    ranges_df = exchange.gather(
        exchange.send(
            texts_df,
            partial(_sort_blocks, order),
            partial(_merge_intermediate_runs, order),
        )
    )
    spans_df = map_batches(
        ranges_df,
        partial(_merge_ranges, order),
        "id long, content long, start long, end long",
    )
    # The size of each span set is bounded by the text length, however many duplicates the row has.
    row_spans_df = spans_df.groupBy(struct("id", "content").alias("row_key")).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return materialize_and_free_shuffle(
        _merge_overlapping_spans(row_spans_df), "spans"
    ).rows


def remove_repeated_spans(
    documents: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, **sizing_options: int
) -> DataFrame:
    """Return each input row as a `document` struct with its `n_bytes`, repeated `spans` and `remains`.

    `remains` lists the byte strings before, between and after the spans. Repeats are detected on the
    original input and every occurrence is removed. `sizing_options` is passed to `find_repeated_spans`.

    Null text is treated as empty, and texts of any length are searched in full. Duplicate
    rows count as repeats of each other. IDs do not affect matching and may be null. Other
    columns are preserved inside `document`, and empty input produces an empty result.
    """
    spans_df = find_repeated_spans(documents, min_bytes, **sizing_options)
    candidates_df, unmatched_df = split_by_candidate_keys(
        wrap_documents(documents), spans_df, "row_key"
    )
    joined_df = skew_aware_join(
        candidates_df, spans_df, ["row_key"], "left"
    ).unionByName(unmatched_df, allowMissingColumns=True)
    joined_df = joined_df.select(
        "document",
        coalesce("spans", expr(_EMPTY_SPANS_SQL)).alias("spans"),
        text_or_empty("document.text").cast("binary").alias("bytes"),
    )
    remaining_segments = zip_with(
        array_prepend("spans.end", 0),
        array_append("spans.start", length("bytes")),
        lambda start, end: substring("bytes", start + 1, end - start),
    )
    return joined_df.select(
        "document",
        length("bytes").cast("long").alias("n_bytes"),
        "spans",
        remaining_segments.alias("remains"),
    )


def drop_repeated_passages(
    documents: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Apply `remove_repeated_spans` and return the documents with all their original columns.

    Characters split by a span boundary are removed entirely, `n_chars` is
    recomputed if the column exists, and documents with no remaining text are
    dropped. Documents without repeats are returned unchanged.
    """
    has_repeats = size("spans") > 0
    deduplicated_df = remove_repeated_spans(documents, min_bytes).withColumn(
        "text",
        when(has_repeats, array_join(transform("remains", _trim_partial_utf8), "")),
    )
    updated_document = col("document").withField("text", col("text"))
    if "n_chars" in documents.columns:
        updated_document = updated_document.withField(
            "n_chars", length("text").cast(documents.schema["n_chars"].dataType)
        )
    output_documents = when(~has_repeats, array("document")).when(
        col("text") != "", array(updated_document)
    )
    return deduplicated_df.select(inline(output_documents))


def _trim_partial_utf8(piece: Column) -> Column:
    """Decode a UTF-8 byte slice, trimming any partial character (up to three bytes) from each end."""
    trim_lengths = sorted(
        ((leading, trailing) for leading in range(4) for trailing in range(4)), key=sum
    )
    candidates = (
        substring(piece, leading + 1, length(piece) - leading - trailing)
        for leading, trailing in trim_lengths
    )
    return coalesce(
        *(try_validate_utf8(candidate.cast("string")) for candidate in candidates),
        piece.cast("string"),
    )


def _sample_windows(
    documents: DataFrame, window_bytes: int, range_bytes: int
) -> DataFrame:
    """Sample evenly spaced byte windows across the corpus, targeting a fixed number per required range."""
    texts_df = documents.select("doc_id", text_or_empty().cast("binary").alias("text"))
    texts_df = texts_df.withColumn(
        "windows", length("text").cast("long") - (window_bytes - 1)
    ).filter("windows > 0")
    num_windows = texts_df.agg(F.sum("windows")).first()[0] or 0
    num_ranges = min(
        max(
            math.ceil(num_windows / range_bytes),
            get_default_parallelism(documents.sparkSession),
        ),
        _MAX_RANGES,
    )
    stride = max(1, math.ceil(num_windows / (num_ranges * _SAMPLES_PER_RANGE)))
    sampled_df = texts_df.withColumn(
        "first", pmod(xxhash64("doc_id", "text"), lit(stride))
    ).filter("first < windows")
    starts = sequence("first", col("windows") - 1, lit(stride))
    window_col = explode(
        transform(starts, lambda start: substring("text", start + 1, window_bytes))
    ).alias("window")
    # Duplicate rows are either all sampled or all skipped, so count them only once.
    return sampled_df.select("doc_id", window_col).distinct().select("window")


def plan_suffix_ranges(
    documents: DataFrame, window_bytes: int, range_bytes: int
) -> SuffixOrder:
    """Plan load-balanced suffix ranges, marking any key that would fill a whole range as frequent."""

    def compute_keys(windows: pa.Array) -> pa.Array:
        return pa.array(
            map(SuffixOrder(window_bytes).key_of, windows.to_pylist()), pa.binary()
        )

    key_col = make_batched_udf(
        documents.sparkSession, compute_keys, "binary", _BLOCK_BYTES
    )("window")
    with save(
        _sample_windows(documents, window_bytes, range_bytes).withColumn(
            "key", key_col
        ),
        "sample",
    ) as sample:
        frequent_keys_df = (
            sample.rows.groupBy("key")
            .count()
            .filter(col("count") >= _SAMPLES_PER_RANGE)
            .select("key")
        )
        infrequent_keys_df = skew_aware_join(
            sample.rows, frequent_keys_df, ["key"], "left_anti"
        ).select("key")
        windows_df = (
            skew_aware_join(sample.rows, frequent_keys_df, ["key"], "left_semi")
            .select("window")
            .distinct()
        )
        # The ratio of individual windows to anchors is roughly the ratio of samples to splitters.
        windows_per_range = max(1, math.ceil(sample.count / _MAX_RANGES))
        splitters = _sample_every_nth(
            infrequent_keys_df, _SAMPLES_PER_RANGE
        ), _sample_every_nth(windows_df, windows_per_range)
        return SuffixOrder.cut_at(
            window_bytes, *splitters, frequent_keys_df.toArrow()["key"].to_pylist()
        )


def _sample_every_nth(df: DataFrame, step: int) -> list[bytes]:
    ranked_df = df.orderBy(df.columns).withColumn("rank", monotonically_increasing_id())
    return (
        ranked_df.filter(col("rank") % step == step - 1).toArrow().column(0).to_pylist()
    )


def _sort_blocks(
    order: Broadcast[SuffixOrder], hop: ShuffleStage, batches: Batches
) -> Batches:
    for block in _iter_suffix_blocks(order.value, batches):
        yield cell(
            TaskContext.get().partitionId() % hop.parts, _SPANS, pack(*block.repeats())
        )
        for group, run in order.value.runs(block.sorted_entries(), hop.stride):
            yield hop.cell(group, _RUN, run)


def _merge_intermediate_runs(
    order: Broadcast[SuffixOrder], hop: ShuffleStage, batches: Batches
) -> Batches:
    for block in split_batches(batches, "packed", _BLOCK_BYTES):
        is_run = block["kind"].to_numpy() == _RUN
        yield block.filter(~is_run)
        for group, run in order.value.runs(
            merge_sorted_runs(block["packed"].filter(is_run).to_pylist()), hop.stride
        ):
            yield hop.cell(group, _RUN, run)


def _iter_suffix_blocks(order: SuffixOrder, batches: Batches) -> Iterator[SuffixBlock]:
    block = SuffixBlock(order)
    for row_id, row_content, text in iter_rows(batches, "id", "content", "text"):
        for offset in range(0, len(text) - order.window + 1, _WINDOW_BATCH_SIZE):
            block.add(
                row_id,
                row_content,
                text[offset : offset + _WINDOW_BATCH_SIZE + order.window - 1],
                offset,
            )
            if len(block) >= _SUFFIXES_PER_BLOCK:
                yield block
                block = SuffixBlock(order)
    if len(block):
        yield block


def _merge_ranges(order: Broadcast[SuffixOrder], batches: Batches) -> Batches:
    for _, kind, cells in iter_received_groups(batches):
        for spans in (
            find_repeated_spans_in_range(order.value, cells)
            if kind == _RUN
            else map(unpack, cells)
        ):
            yield pa.record_batch(
                [np.ascontiguousarray(column) for column in spans], _SPAN_COLUMNS
            )


def _merge_overlapping_spans(row_spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently; a gap occurs where an end precedes the next start.
    """
    boundaries_df = row_spans_df.select(
        "row_key",
        sort_array("spans.start").alias("starts"),
        sort_array("spans.end").alias("ends"),
    )
    starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > get("ends", i - 1))
    )
    ends = F.filter(
        "ends", lambda end, i: (i == size("ends") - 1) | (end < get("starts", i + 1))
    )
    return boundaries_df.select(
        "row_key", arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans")
    )
