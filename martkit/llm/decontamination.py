"""Detect and remove benchmark contamination in training documents.

Benchmark items are indexed in a word-level generalised suffix automaton. Documents are matched
map-side: the longest match ending at each word determines whether a benchmark n-gram ends there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.automaton import ROOT, SuffixAutomaton
from martkit.llm.corpus import (
    as_bytes,
    expand_struct,
    make_text_udf,
    unpack_row,
    pack_row,
)
from martkit.llm.spans import SPANS_TYPE, Spans, run_starts
from martkit.llm.words import LOWER_ALPHANUMERIC, TokenizedTexts
from martkit.storage import materialize

# Bytes of benchmark text per automaton. The automaton needs about 80 times this much memory.
PART_BYTES = 4 * 2**20
_HITS_SCHEMA = f"hits {SPANS_TYPE}, item_ids array<string>, longest_match bigint"
_CONTAMINATION_SCHEMA = f"n_words bigint, n_hit bigint, {_HITS_SCHEMA}, cut binary"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Flag document words covered by an n-gram of ``window`` words from a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; items shorter than ``window`` must match in full.
    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Null text has
    no words. Rows with the same id count as one item; items with a null id still match, but are
    omitted from ``item_ids``.

    Returns every document with ``n_words``, ``n_hit``, the matched word spans ``hits``, the sorted
    ``item_ids`` as strings, and ``longest_match``, the word count of the longest match ending at a hit.

    Each task holds one automaton, built from about ``part_bytes`` of benchmark text, at a time.
    A larger benchmark is sharded, which costs one extra document scan per additional shard, plus
    one join on the text hash and, if present, ``doc_id``.
    """
    matches = _match_benchmark(documents, benchmark, window, part_bytes)
    return unpack_row(matches, "n_words", "n_hit", "hits", "item_ids", "longest_match")


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_coverage: float = 0.2,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove the spans flagged by `find_contamination` from ``text``, leaving the rest unchanged.

    A document is dropped if its fraction of contaminated words exceeds ``max_coverage``.
    """
    matches = _match_benchmark(documents, benchmark, window, part_bytes)
    retained = matches.filter(F.col("n_hit") <= max_coverage * F.col("n_words"))
    return unpack_row(
        retained.withColumn(
            "text", F.coalesce(retained.cut.cast("string"), "row.text")
        ),
        "text",
    )


def _match_benchmark(
    documents: DataFrame, benchmark: DataFrame, window: int, part_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), as_bytes("text").alias("text")
    )
    total_bytes = F.sum(F.length("text") + F.length(as_bytes("item_id")) + 1)
    num_shards = math.ceil((items.agg(total_bytes).first()[0] or 1) / part_bytes)

    def match_shard(shard: int, prior_hits: Column) -> Column:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        ).distinct()
        index = _BenchmarkIndex(
            *(column.to_pylist() for column in shard_items.toArrow().columns), window
        )
        return expand_struct(
            make_text_udf(index.examine, _CONTAMINATION_SCHEMA)("row.text", prior_hits)
        )

    # Include the id in the join key so that duplicate texts don't skew the join onto one task.
    id_columns = [name for name in documents.columns if name.lower() == "doc_id"]
    digest = F.concat_ws(" ", F.sha2("text", 256), *id_columns).alias("digest")
    packed_df = documents.select(pack_row(), digest)
    no_prior_hits = F.lit(None).cast("boolean")
    if num_shards == 1:
        return packed_df.select("row", match_shard(0, no_prior_hits))

    def materialize_hits(shard: int) -> DataFrame:
        contaminated = packed_df.select(
            "digest", match_shard(shard, no_prior_hits)
        ).filter("n_hit > 0")
        return materialize(
            contaminated.selectExpr(
                "digest", "(hits, item_ids, longest_match) AS found"
            )
        ).frame

    hits_by_digest = reduce(
        DataFrame.union, map(materialize_hits, range(1, num_shards))
    ).groupBy("digest")
    prior_hits = materialize(
        hits_by_digest.agg(F.collect_set("found").alias("earlier"))
    ).frame
    return packed_df.join(prior_hits, "digest", "left").select(
        "row", match_shard(0, F.col("earlier"))
    )


@dataclass(eq=False)
class _Window:
    """An n-gram of ``length`` words and the ids of the benchmark items it was extracted from."""

    length: int
    item_ids: set[str | None] = field(default_factory=set)


class _BenchmarkIndex:
    """A suffix automaton over benchmark items, with the n-grams that can end at each state."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], window: int
    ) -> None:
        words = TokenizedTexts.of(texts, LOWER_ALPHANUMERIC)
        self._vocabulary = np.unique(words.hashes)
        self._automaton = automaton = SuffixAutomaton()
        prefix_states = [
            automaton.add(text.translate(LOWER_ALPHANUMERIC).split()) for text in texts
        ]
        links = automaton.links
        lengths = automaton.lengths
        states_by_length = sorted(range(ROOT + 1, len(links)), key=lengths.__getitem__)

        last_ngram_state = list(range(len(links)))
        for state in states_by_length:
            if lengths[links[state]] >= window:
                last_ngram_state[state] = last_ngram_state[links[state]]
        ngrams: dict[int, _Window] = {}
        for item_id, states in zip(item_ids, prefix_states):
            length = min(window, len(states))
            for state in states[length - 1 :]:
                ngrams.setdefault(
                    last_ngram_state[state], _Window(length)
                ).item_ids.add(item_id)

        self._shortest = min(
            (ngram.length for ngram in ngrams.values()), default=window
        )
        self._endings: list[tuple[_Window, ...]] = [()] * len(links)
        for state in states_by_length:
            state_ngrams = (ngrams[state],) if state in ngrams else ()
            self._endings[state] = state_ngrams + self._endings[links[state]]

    def examine(self, texts: list[bytes], prior_hits: list[list[dict] | None]) -> dict:
        """Match each text against this shard and merge in ``prior_hits`` from the other shards."""
        words = TokenizedTexts.of(texts, LOWER_ALPHANUMERIC)
        hits, longest_matches = [], [0] * len(texts)
        ngrams_by_text: list[set[_Window]] = [set() for _ in texts]
        for text_index, end, ngram, match_length in self._occurrences(words):
            hits.append((end - ngram.length, end))
            ngrams_by_text[text_index].add(ngram)
            longest_matches[text_index] = max(longest_matches[text_index], match_length)
        item_ids = [
            set().union(*(ngram.item_ids for ngram in ngrams))
            for ngrams in ngrams_by_text
        ]
        for text_index, shard_results in enumerate(prior_hits):
            for result in shard_results or ():
                offset = words.firsts[text_index]
                hits += [
                    (offset + hit["start"], offset + hit["end"])
                    for hit in result["hits"]
                ]
                item_ids[text_index].update(result["item_ids"])
                longest_matches[text_index] = max(
                    longest_matches[text_index], result["longest_match"]
                )

        spans = Spans.merged(words.firsts, *np.array(hits, np.int64).reshape(-1, 2).T)
        n_hit = spans.covered()
        return {
            "n_words": words.counts,
            "n_hit": n_hit,
            "hits": spans.by_text(),
            "item_ids": [sorted(ids - {None}) for ids in item_ids],
            "longest_match": longest_matches,
            "cut": [
                text if count else None
                for text, count in zip(words.without(spans), n_hit)
            ],
        }

    def _occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, _Window, int]]:
        """Yield (text index, end offset, n-gram, longest match length) for each n-gram occurrence.

        An out-of-vocabulary word resets the automaton to its root, so the segments between such
        words are matched independently, and those too short for any n-gram are skipped.
        """
        in_vocabulary = np.asarray(pc.is_in(words.hashes, pa.array(self._vocabulary)))
        starts = run_starts(in_vocabulary, words.owners)
        ends = starts + np.diff(starts, append=len(in_vocabulary))
        is_candidate = in_vocabulary[starts] & (ends - starts >= self._shortest)
        for start, stop in zip(
            starts[is_candidate].tolist(), ends[is_candidate].tolist()
        ):
            segment = words.data[words.offsets[start] : words.offsets[stop]].split()
            matches = self._automaton.longest_matches(segment)
            for end, (state, match_length) in enumerate(matches, start + 1):
                for ngram in self._endings[state]:
                    if match_length >= ngram.length:
                        yield words.owners[start], end, ngram, match_length
