"""A Kneser-Ney n-gram model whose counts stay sharded on the cluster, and perplexity by joining texts to them.

Only a list of the most frequent words, which has a fixed bound, is broadcast. The
counts of all other words lie in the shards, like those of n-grams. To score a text,
its n-grams and unlisted words are sent as *questions* to the shards that hold their
counts, and each shard sends back its share of the text's log probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    floor,
    monotonically_increasing_id,
    octet_length,
    sequence,
    struct,
)

from wayline.llm.arrays import find_sorted, pack, run_starts, fibonacci_hash, unpack
from wayline.llm.corpus import select_keyed_texts, text_or_empty
from wayline.llm.exchange import (
    CELL_SCHEMA,
    FAN_OUT,
    Exchange,
    RoutedBatch,
    iter_received_groups,
    cell,
)
from wayline.llm.ngram_counts import (
    UNKNOWN,
    NgramCounts,
    ShardLayout,
    NgramLevel,
    estimate_discounts,
    is_hashed,
    sort_keys,
    tokenize_texts,
)
from wayline.llm.tasks import (
    Batches,
    split_batches,
    map_batches,
    iter_rows,
    materialize_and_free_shuffle,
)
from wayline.session import get_default_parallelism, repartition_if_small
from wayline.storage.scratch import MaterializedResult

NGRAM_ORDER = 3
MAX_FREQUENT_WORDS = 2_000_000
SHARD_TOKENS = 1_000_000
NUM_PASSES = 2
TASK_BYTES = 128 * 2**20

_BLOCK_BYTES = 4 * 2**20
_AGGREGATION_BATCH_ROWS = 2**20
_ADDRESS_BLOCK_SIZE = 2**10

# A cell's kind is the order of the counts that it holds, or one of these, which arrive after all counts.
_ROSTER = 100
_QUESTIONS = 101
_WORD_QUESTIONS = 102
_ANSWERS = 103
# In place of an order, this marks a tally whose keys are listed words and not counts.
_WORD_COUNT_KIND = 0


@dataclass(frozen=True)
class _ModelParameters:
    """The small part of a model: discounts by order, and what gives a word its probability without context.

    That is the continuation count of each `listed` word, the `total` of all words' counts, and the
    probability of an `unseen` word, which every other word gets on top of its own.
    """

    discounts: dict[int, np.ndarray]
    listed: np.ndarray
    total: int
    unseen: float

    def unigrams(self, counts: np.ndarray) -> np.ndarray:
        return (counts - self.discounts[1][np.minimum(counts, 3)]) / max(
            self.total, 1
        ) + self.unseen


class _ModelShard:
    """The probabilities that one shard's counts give."""

    def __init__(self, parameters: _ModelParameters):
        self._parameters = parameters
        self._levels: dict[int, NgramLevel] = {}
        # The last count answers for a word that is not here.
        self._unlisted = np.empty(0, np.int64)
        self._counts = np.zeros(1, np.int64)

    def add(self, highest: int, stored: NgramCounts) -> None:
        for order, table in _with_lower_orders(highest, stored, lowest=3):
            if order == 1:
                self._unlisted, self._counts = table.grams[0], np.append(
                    table.counts, 0
                )
            else:
                self._levels[order] = NgramLevel(
                    table, self._parameters.discounts[order]
                )

    def unigrams(self, words: np.ndarray) -> np.ndarray:
        """The probability of each word without context. An unlisted word whose count is not here is taken as unseen."""
        hashed = is_hashed(words)
        counts = self._parameters.listed[np.where(hashed, UNKNOWN, words)]
        counts[hashed] = self._counts[find_sorted(self._unlisted, words[hashed])]
        return self._parameters.unigrams(counts)

    def in_context(self, grams: np.ndarray) -> np.ndarray:
        """The probability of each last word; for an unlisted one, divided by the unigram that its home answers with.

        The quotient is right even if the word's count is not here: then no n-gram
        here ends in it, so its probability is a multiple of its unigram.
        """
        probabilities = unigrams = self.unigrams(grams[-1])
        for order in sorted(self._levels):
            probabilities = self._levels[order].interpolate(
                grams[-order:], probabilities
            )
        return np.where(is_hashed(grams[-1]), probabilities / unigrams, probabilities)


@dataclass(frozen=True)
class _ScoringPass:
    """The `shards` that one job asks. Each is repeated in several `lanes`, which share out the texts between them."""

    shards: range
    lanes: int
    sums: Exchange

    @property
    def parts(self) -> int:
        return len(self.shards) * self.lanes

    def part_of(self, shards: np.ndarray, addresses: np.ndarray) -> np.ndarray:
        return shards // self.shards.step * self.lanes + _hash_partition_addresses(
            addresses, self.lanes
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Its tables lie in scratch space, which a `with` block frees."""

    layout: Broadcast[ShardLayout]
    parameters: Broadcast[_ModelParameters]
    ngrams: MaterializedResult
    bigrams: MaterializedResult
    fan_out: int

    def __enter__(self) -> LanguageModel:
        return self

    def __exit__(self, *_exception: object) -> None:
        self.ngrams.discard()
        self.bigrams.discard()
        self.layout.destroy()
        self.parameters.destroy()

    def perplexities(
        self,
        documents: DataFrame,
        passes: int = NUM_PASSES,
        task_bytes: int = TASK_BYTES,
    ) -> DataFrame:
        """`row_key`, `n_tokens` and `perplexity` of each distinct row. The end of a text counts as a token.

        The shards are asked in `passes` jobs, which divides the peak size of the shuffle,
        and one task answers the questions of about `task_bytes` of text. Neither changes a result.
        """
        shards = self.layout.value.shards
        rows, size = documents.agg(
            F.count("*"), F.sum(octet_length(text_or_empty()))
        ).first()
        lanes = max(1, math.ceil((size or 0) / shards / task_bytes))
        sums = Exchange(
            max(
                math.ceil(rows / _AGGREGATION_BATCH_ROWS),
                get_default_parallelism(documents.sparkSession),
            ),
            self.fan_out,
        )
        turns = [
            _ScoringPass(range(first, shards, passes), lanes, sums)
            for first in range(min(passes, shards))
        ]
        # After the sort, a task that is run again gives each row the same address for its answers.
        texts = (
            select_keyed_texts(documents)
            .select("row_key.*", "text")
            .sortWithinPartitions("id", "content")
        )
        texts = texts.withColumn("address", monotonically_increasing_id())
        with ExitStack() as scratch:
            shares = [
                scratch.enter_context(self._ask(texts, turn)).rows for turn in turns
            ]
            totals = reduce(DataFrame.union, shares).groupBy(
                struct("id", "content").alias("row_key")
            )
            perplexity = exp(
                -len(turns) * F.sum("log_probability") / F.sum("n_tokens")
            ).alias("perplexity")
            return materialize_and_free_shuffle(
                totals.agg(F.max("n_tokens").alias("n_tokens"), perplexity),
                "perplexities",
            ).rows

    def _ask(self, texts: DataFrame, turn: _ScoringPass) -> MaterializedResult:
        """Each row's log probability over those of its questions that go to this turn's shards."""
        first_lane = floor(col("part") / turn.shards.step).cast("int") * turn.lanes
        counts = self.ngrams.rows.union(self.bigrams.rows).filter(
            col("part") % turn.shards.step == turn.shards.start
        )
        counts = counts.withColumn(
            "part", explode(sequence(first_lane, first_lane + (turn.lanes - 1)))
        )
        join = Exchange(turn.parts, self.fan_out)
        joined = join.gather(
            counts.union(
                join.send_parcels(
                    texts, partial(_emit_lookup_requests, self.layout, turn)
                )
            )
        )
        answers = turn.sums.send_parcels(
            joined, partial(_process_lookup_requests, self.parameters, turn)
        )
        schema = "id long, content long, n_tokens long, log_probability double"
        return materialize_and_free_shuffle(
            map_batches(turn.sums.gather(answers), _aggregate_lookup_results, schema),
            "log-probabilities",
        )


def train_language_model(
    trusted: DataFrame,
    order: int = NGRAM_ORDER,
    listed_words: int = MAX_FREQUENT_WORDS,
    shard_tokens: int = SHARD_TOKENS,
    fan_out: int = FAN_OUT,
) -> LanguageModel:
    """An interpolated modified Kneser-Ney model of every whole `text` in `trusted`; no n-gram is pruned.

    The vocabulary is every token of those texts. At most `listed_words` of the
    most frequent are broadcast, to spread them over shards and give them short
    ids, and a shard holds the counts of about `shard_tokens` tokens. Neither
    changes a result. Without trusted text all tokens are equally likely.
    """
    if order < 3:
        raise ValueError(f"cannot build a model of order {order}")
    context = trusted.sparkSession.sparkContext
    texts = repartition_if_small(trusted.select(text_or_empty().alias("text")))
    layout = _build_layout(texts, order, listed_words, shard_tokens)
    shared = context.broadcast(layout)
    exchange = Exchange(layout.shards, fan_out)

    def add_up(
        rows: DataFrame,
        count: Callable[[Broadcast[ShardLayout], Batches], Iterator[RoutedBatch]],
    ) -> MaterializedResult:
        cells = exchange.gather(exchange.send_parcels(rows, partial(count, shared)))
        return materialize_and_free_shuffle(
            map_batches(cells, _merge_counts, CELL_SCHEMA), "counts"
        )

    ngrams = add_up(texts, _count_ngrams)
    with add_up(ngrams.rows, _count_bigrams) as distinct_bigrams:
        parameters = _estimate_parameters(
            ngrams.rows.union(distinct_bigrams.rows), layout
        )
        bigrams = add_up(distinct_bigrams.rows, _replicate_bigrams)
    return LanguageModel(
        shared, context.broadcast(parameters), ngrams, bigrams, fan_out
    )


def _build_layout(
    texts: DataFrame, order: int, listed_words: int, shard_tokens: int
) -> ShardLayout:
    def count_tokens(batches: Batches) -> Batches:
        for block in split_batches(batches, "text", _BLOCK_BYTES):
            tokens = tokenize_texts(block["text"])
            yield pa.record_batch(
                {
                    "token": tokens.hashes().view(np.int64),
                    "n": np.bincount(tokens.codes),
                }
            )

    totals = (
        map_batches(texts, count_tokens, "token long, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    with materialize_and_free_shuffle(totals, "tokens") as counted:
        histogram = (
            counted.rows.groupBy("n").count().toArrow().sort_by([("n", "descending")])
        )
        times, tokens = (column.to_numpy() for column in histogram.columns)
        too_rare = int(times[np.cumsum(tokens) > listed_words].max(initial=0))
        listed = counted.rows.filter(col("n") > too_rare).toArrow()
    listed = listed.sort_by([("n", "descending"), ("token", "ascending")])
    ends = texts.count()
    shards = max(
        math.ceil((times @ tokens + ends) / shard_tokens),
        get_default_parallelism(texts.sparkSession),
    )
    unlisted = int(tokens.sum()) - len(listed)
    return ShardLayout(
        order,
        shards,
        listed["token"].to_numpy(),
        listed["n"].to_numpy(),
        ends,
        unlisted,
    )


def _estimate_parameters(tables: DataFrame, layout: ShardLayout) -> _ModelParameters:
    tallies = map_batches(
        tables, _compute_count_statistics, "order long, key long, n long"
    )
    totals = (
        tallies.groupBy("order", "key")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("key")
    )
    orders, keys, counts = (column.to_numpy() for column in totals.columns)
    by_word, *by_count = (
        (keys[orders == order], counts[orders == order])
        for order in (_WORD_COUNT_KIND, *range(1, layout.order + 1))
    )
    listed = np.zeros(layout.size, np.int64)
    listed.put(*by_word)
    seen_times = [
        Counter(dict(zip(times.tolist(), grams.tolist()))) for times, grams in by_count
    ]
    seen_times[0].update(listed.tolist())
    discounts = {
        order: estimate_discounts(seen) for order, seen in enumerate(seen_times, 1)
    }
    times, words = np.array(sorted(seen_times[0].items())).T
    total = int(times @ words)
    freed = discounts[1][np.minimum(times, 3)] @ words / total if total else 1.0
    # Every word but the start mark can be predicted.
    return _ModelParameters(
        discounts, listed, total, freed / (layout.size + layout.unlisted - 1)
    )


def _unpack_count_tables(batches: Batches) -> Iterator[tuple[int, NgramCounts]]:
    return (
        (order, NgramCounts.from_columns(unpack(packed)))
        for order, packed in iter_rows(batches, "kind", "packed")
    )


def _with_lower_orders(
    order: int, table: NgramCounts, lowest: int
) -> Iterator[tuple[int, NgramCounts]]:
    """A table and its continuation counts down to `lowest`. From 3 up, a shard's own counts are complete."""
    yield order, table
    for lower in range(order - 1, lowest - 1, -1):
        table = table.continuations()
        yield lower, table


def _count_ngrams(
    shared: Broadcast[ShardLayout], batches: Batches
) -> Iterator[RoutedBatch]:
    layout = shared.value
    for block in split_batches(batches, "text", _BLOCK_BYTES):
        table = NgramCounts.of(layout.ngrams(block["text"])[1])
        yield RoutedBatch(layout.order, layout.shard_of(table.grams), table.columns())


def _count_bigrams(
    shared: Broadcast[ShardLayout], batches: Batches
) -> Iterator[RoutedBatch]:
    """Bigrams that end in an unlisted word meet at its home, where its continuation count is thus complete."""
    layout = shared.value
    for order, table in _unpack_count_tables(batches):
        *_, (_, bigrams) = _with_lower_orders(order, table, lowest=2)
        first, last = bigrams.grams
        yield RoutedBatch(
            2,
            layout.home_of(np.where(is_hashed(last), last, first + last)),
            bigrams.columns(),
        )


def _replicate_bigrams(
    shared: Broadcast[ShardLayout], batches: Batches
) -> Iterator[RoutedBatch]:
    """Bigrams go wherever they are needed. An unlisted word's count goes home, and with those that end in it."""
    layout = shared.value
    for _, bigrams in _unpack_count_tables(batches):
        positions, shards = layout.shards_needing(bigrams.grams)
        yield RoutedBatch(2, shards, bigrams.columns(positions))
        last = bigrams.grams[1]
        words, counts = np.unique(last[is_hashed(last)], return_counts=True)
        along = is_hashed(last)[positions]
        wanted = np.hstack(
            ([words, layout.home_of(words)], [last[positions[along]], shards[along]])
        )
        sent, destinations = NgramCounts.of(wanted).grams
        yield RoutedBatch(1, destinations, [sent, counts[np.searchsorted(words, sent)]])


def _merge_counts(batches: Batches) -> Batches:
    for shard, order, cells in iter_received_groups(batches):
        table = NgramCounts.total(
            NgramCounts.from_columns(unpack(packed)) for packed in cells
        )
        yield cell(shard, order, pack(*table.columns()))


def _compute_count_statistics(batches: Batches) -> Batches:
    """The continuation count by listed word, the number of other words by count, and of n-grams by count up to 4."""

    def batch(order: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "order": np.full(len(keys), order),
                "key": keys.astype(np.int64),
                "n": counts,
            }
        )

    for highest, stored in _unpack_count_tables(batches):
        for order, table in _with_lower_orders(
            highest, stored, lowest=1 if highest == 2 else 3
        ):
            by_count = is_hashed(table.grams[0]) if order == 1 else table.counts <= 4
            yield batch(order, *np.unique(table.counts[by_count], return_counts=True))
            if order == 1:
                yield batch(_WORD_COUNT_KIND, *table.columns(~by_count))


def _hash_partition_addresses(addresses: np.ndarray, choices: int) -> np.ndarray:
    """One of the choices for each address; the same for neighbours, so that their cells stay full."""
    return fibonacci_hash(addresses // _ADDRESS_BLOCK_SIZE, 31) * choices >> 31


def _emit_lookup_requests(
    shared: Broadcast[ShardLayout], turn: _ScoringPass, batches: Batches
) -> Iterator[RoutedBatch]:
    """Each row's distinct n-grams and unlisted words with their frequency, and a roster of the rows by address."""
    layout = shared.value

    def questions(
        kind: int,
        grams: np.ndarray,
        shards: np.ndarray,
        rows: np.ndarray,
        addresses: np.ndarray,
    ) -> RoutedBatch:
        due = np.flatnonzero(shards % turn.shards.step == turn.shards.start)
        order = np.argsort(keys := sort_keys(grams.take(due, axis=1)), kind="stable")
        starts = run_starts(keys[order], rows[due := due[order]])
        distinct = due[starts]
        times = np.diff(starts, append=len(due)).astype(np.int32)
        askers = addresses[rows[distinct]]
        return RoutedBatch(
            kind,
            turn.part_of(shards[distinct], askers),
            [*grams.take(distinct, axis=1), askers, times],
        )

    def parcels(block: pa.RecordBatch) -> Iterator[RoutedBatch]:
        rows, grams = layout.ngrams(block["text"])
        addresses, ids, contents = (
            block[name].to_numpy() for name in ("address", "id", "content")
        )
        yield RoutedBatch(
            _ROSTER,
            _hash_partition_addresses(addresses, turn.parts),
            [addresses, ids, contents, np.bincount(rows)],
        )
        yield questions(_QUESTIONS, grams, layout.shard_of(grams), rows, addresses)
        unlisted = is_hashed(grams[-1])
        words = grams[-1:, unlisted]
        yield questions(
            _WORD_QUESTIONS, words, layout.home_of(words[0]), rows[unlisted], addresses
        )

    for block in split_batches(batches, "text", _BLOCK_BYTES):
        yield from parcels(block)


def _process_lookup_requests(
    parameters: Broadcast[_ModelParameters], turn: _ScoringPass, batches: Batches
) -> Iterator[RoutedBatch]:
    """Hold the counts of the partition's shard, and stream its questions past them."""
    shard = _ModelShard(parameters.value)
    for kind, packed in iter_rows(batches, "kind", "packed"):
        columns = unpack(packed)
        if kind == _ROSTER:
            yield RoutedBatch(
                _ROSTER, _hash_partition_addresses(columns[0], turn.sums.parts), columns
            )
        elif kind in (_QUESTIONS, _WORD_QUESTIONS):
            *grams, askers, times = columns
            factors = (
                shard.in_context(np.stack(grams))
                if kind == _QUESTIONS
                else shard.unigrams(*grams)
            )
            addresses, rows = np.unique(askers, return_inverse=True)
            sums = np.bincount(rows, times * np.log(factors))
            yield RoutedBatch(
                _ANSWERS,
                _hash_partition_addresses(addresses, turn.sums.parts),
                [addresses, sums],
            )
        else:
            shard.add(kind, NgramCounts.from_columns(columns))


def _aggregate_lookup_results(batches: Batches) -> Batches:
    kinds = (map(unpack, cells) for _, _, cells in iter_received_groups(batches))
    if rosters := next(kinds, None):
        roster = np.hstack(list(rosters))
        addresses, ids, contents, tokens = np.ascontiguousarray(
            roster[:, np.argsort(roster[0])]
        )
        totals = np.zeros(len(addresses))
        for answered, sums in next(kinds, ()):
            np.add.at(totals, np.searchsorted(addresses, answered), sums)
        yield pa.record_batch(
            {
                "id": ids,
                "content": contents,
                "n_tokens": tokens,
                "log_probability": totals,
            }
        )
