"""Exact substring deduplication against earlier documents, using sharded suffix arrays.

A corpus-wide suffix array won't fit in one task, but only identical substrings need co-locating.

1. Each substring gets a content-based key (`find_minimizer_runs`). A substring with a unique key
   cannot be a duplicate and is not indexed.
2. Each key is assigned a shard based on its first occurrence. All copies of a substring therefore
   share a shard, and the substrings of a duplicated passage are shuffled together as one segment.
3. A suffix array and Burrows-Wheeler transform are built per shard. `build_lcp_array` then gives
   the intervals of identical substrings, and the earliest document in each keeps its bytes.
4. Shards for hot keys are split into parts. Only the earliest occurrence of a substring in each
   part then remains unresolved, and those few are compared byte for byte.

Hashes are used only for partitioning, so collisions affect performance but never correctness.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.blocks import BLOCK_BYTES, MAX_ID, Block, PartitionedCorpus
from martkit.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from martkit.llm.corpus import unpack_row
from martkit.llm.hashing import combine_hashes
from martkit.llm.minimizers import MIN_LENGTH, find_minimizer_runs
from martkit.llm.spans import SPANS_TYPE, Spans, sizes_to_offsets, run_starts

# Small shards are indexed together in batches of about this size.
_INDEX_BYTES = 2**16
_PASSAGES_SCHEMA = "shard bigint, split boolean, doc_id bigint, start int, text binary"
_MATCHES_SCHEMA = "block int, doc_id bigint, start int, end int, doubtful binary"


def remove_earlier_strings(
    documents: DataFrame,
    min_length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    copies_per_shard: int = 256,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs under a smaller ``doc_id``.

    Text is UTF-8, and null text is treated as empty. Matches never cross document boundaries, and
    rows with the same ID are not deduplicated against each other. Null IDs sort last. A shard is
    split if a substring occurs more than ``copies_per_shard`` times, without affecting the result.

    Returns every row with ``n_bytes``, ``n_removed``, ``removed`` (the merged byte ranges) and
    ``kept`` (the remaining bytes). ``text`` is ``kept`` decoded, with U+FFFD for split characters.
    """
    if min_length < MIN_LENGTH:
        raise ValueError(f"min_length must be at least {MIN_LENGTH}")
    router = _CandidateRouter(min_length, copies_per_shard)
    corpus = PartitionedCorpus.deal(documents, block_bytes)
    key_counts = corpus.scan(router.tally_keys, "key int, stretch smallint, copies int")
    assignments = corpus.gather(
        router.choose_homes, "key int, home bigint, parts int", key_counts
    )
    passages = corpus.scan(router.send_passages, _PASSAGES_SCHEMA, assignments)
    matches = corpus.gather(
        _ShardMatcher(min_length, corpus.count).search_shards, _MATCHES_SCHEMA, passages
    )
    duplicates = corpus.gather(
        _resolve_ambiguous_matches, "start int, end int", matches
    )
    output_schema = (
        f"kept binary, n_bytes bigint, n_removed bigint, removed {SPANS_TYPE}"
    )
    deduplicated_df = corpus.finish(_remove_duplicate_spans, output_schema, duplicates)
    decoded_df = deduplicated_df.withColumn(
        "text", F.make_valid_utf8(deduplicated_df.kept.cast("string"))
    )
    return unpack_row(decoded_df, "text", "kept", "n_bytes", "n_removed", "removed")


@dataclass(frozen=True)
class _CandidateRouter:
    """Routes each candidate duplicate substring to the shard that holds its copies."""

    length: int
    copies_per_shard: int

    def tally_keys(self, block: Block) -> pd.DataFrame:
        """Return each distinct key with its first ``stretch`` and occurrence count.

        A key whose occurrences all fall within one ``stretch`` is counted once.
        """
        runs = find_minimizer_runs(block.texts, self.length)
        order = np.argsort(runs.hash.to_numpy())
        hashes = runs.hash.to_numpy()[order]
        segments = runs.stretch.to_numpy()[order]
        starts = run_starts(hashes)
        duplicate_indices = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        key_indices = duplicate_indices - np.arange(1, len(duplicate_indices) + 1)
        first_segments = segments[starts]
        counts = np.ones(len(starts), np.int32)
        multi_segment_keys = key_indices[
            segments[duplicate_indices] != first_segments[key_indices]
        ]
        counts[multi_segment_keys] = np.diff(starts, append=len(hashes))[
            multi_segment_keys
        ]
        np.minimum.at(first_segments, key_indices, segments[duplicate_indices])
        return block.addressed(
            hashes[starts], stretch=first_segments.astype(np.int16), copies=counts
        )

    def choose_homes(self, key_counts: pd.DataFrame) -> pd.DataFrame:
        shared = key_counts[
            (key_counts.copies > 1) | key_counts.key.duplicated(keep=False)
        ].astype(np.int64)
        by_key = shared.assign(place=shared.sender * 2**16 + shared.stretch).groupby(
            "key"
        )
        min_parts = np.maximum(
            by_key.copies.transform("sum") / self.copies_per_shard, 1
        )
        # Round up to a power of two so adjacent keys in a passage usually get the same part count.
        num_parts = np.exp2(np.ceil(np.log2(min_parts))).astype(np.int32)
        return shared.assign(
            to=shared.sender, home=by_key.place.transform("min"), parts=num_parts
        )

    def send_passages(self, block: Block, assignments: pd.DataFrame) -> pd.DataFrame:
        runs = find_minimizer_runs(block.texts, self.length)
        row_indices = block.answered(runs.hash.to_numpy(), assignments)
        runs = runs[row_indices >= 0]
        assignments = assignments.iloc[row_indices[row_indices >= 0]]
        num_parts = assignments.parts.to_numpy(np.uint64)
        shard_ids = combine_hashes(
            assignments.home,
            num_parts,
            combine_hashes(block.number, runs.stretch) % num_parts,
        )
        starts = runs.start.to_numpy()
        ends = runs.end.to_numpy()
        first_runs = run_starts(shard_ids, np.cumsum(starts != np.roll(ends, 1)))
        starts = starts[first_runs]
        ends = np.maximum.reduceat(ends, first_runs) + self.length - 1
        data = b"".join(block.texts)
        shard_ids = shard_ids[first_runs].view(np.int64)
        return pd.DataFrame(
            {
                "to": shard_ids % block.count,
                "shard": shard_ids,
                "split": num_parts[first_runs] > 1,
                "doc_id": block.doc_ids[runs.owner.to_numpy()[first_runs]],
                "start": starts,
                "text": _pieces(data, starts, ends),
            }
        )


@dataclass(frozen=True)
class _ShardMatcher:
    """Finds duplicates within shards and hashes unresolved substrings to ``groups`` partitions."""

    length: int
    groups: int

    def search_shards(self, passages: pd.DataFrame) -> pd.DataFrame:
        """Find duplicate spans and unresolved substrings in each shard.

        Identical passages are indexed only for their earliest document, and later copies are marked
        as duplicates. Unsplit shards left with only one document need no further search.
        """
        passages = passages.assign(n_bytes=passages.text.map(len))
        min_doc_ids = passages.groupby(["shard", "text"], sort=False).doc_id.transform(
            "min"
        )
        duplicates = passages[passages.doc_id > min_doc_ids]
        duplicate_spans = duplicates[["doc_id", "start"]].assign(
            to=duplicates.sender,
            block=duplicates.sender,
            end=duplicates.start + duplicates.n_bytes,
            doubtful=None,
        )
        remaining = passages[passages.doc_id == min_doc_ids]
        ids_by_shard = remaining.groupby("shard", sort=False).doc_id
        needs_search = remaining.split | (
            ids_by_shard.transform("min") < ids_by_shard.transform("max")
        )
        candidates = remaining[needs_search].sort_values("shard")
        shard_ends = (
            candidates.n_bytes.cumsum().groupby(candidates.shard).transform("max")
        )
        batches = candidates.groupby(shard_ends // _INDEX_BYTES)
        return pd.concat(
            [duplicate_spans, *(self._search(batch) for _, batch in batches)]
        )

    def _search(self, passages: pd.DataFrame) -> pd.DataFrame:
        data = b"".join(passages.text)
        sizes = passages.n_bytes.to_numpy()
        offsets = sizes_to_offsets(sizes)
        in_bounds = np.arange(len(data)) + self.length <= np.repeat(offsets[1:], sizes)
        doc_ids = np.where(
            in_bounds, np.repeat(passages.doc_id.to_numpy(), sizes), MAX_ID
        )
        is_duplicate = (
            self._earliest_documents(np.frombuffer(data, np.uint8), doc_ids) < doc_ids
        )

        duplicate_starts = np.flatnonzero(in_bounds & is_duplicate)
        confirmed_spans = Spans.merged(
            offsets, duplicate_starts, duplicate_starts + self.length
        )
        unresolved_starts = np.flatnonzero(
            in_bounds & ~is_duplicate & np.repeat(passages.split.to_numpy(), sizes)
        )
        substrings = _pieces(data, unresolved_starts, unresolved_starts + self.length)
        partition_ids = (
            pd.util.hash_array(substrings) % np.uint64(self.groups)
        ).astype(np.int32)

        starts = np.concatenate([confirmed_spans.starts, unresolved_starts])
        passage_indices = np.searchsorted(offsets, starts, "right") - 1
        shifts = passages.start.to_numpy()[passage_indices] - offsets[passage_indices]
        source_blocks = passages.sender.to_numpy()
        return pd.DataFrame(
            {
                "to": np.concatenate(
                    [source_blocks[confirmed_spans.owners], partition_ids]
                ),
                "block": source_blocks[passage_indices],
                "doc_id": doc_ids[starts],
                "start": starts + shifts,
                "end": np.concatenate(
                    [confirmed_spans.ends, unresolved_starts + self.length]
                )
                + shifts,
                "doubtful": np.concatenate(
                    [np.full(len(confirmed_spans.starts), None), substrings]
                ),
            }
        )

    def _earliest_documents(self, text: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return, for each position, the minimum document ID among occurrences of its substring."""
        suffix_array = build_suffix_array(text, self.length)
        interval_starts = np.flatnonzero(
            build_lcp_array(text[suffix_array - 1], self.length) < self.length
        )
        min_doc_ids = np.minimum.reduceat(doc_ids[suffix_array], interval_starts)
        earliest_doc_ids = np.empty_like(doc_ids)
        earliest_doc_ids[suffix_array] = np.repeat(
            min_doc_ids, np.diff(interval_starts, append=len(text))
        )
        return earliest_doc_ids


def _pieces(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    slices = (data[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
    return np.fromiter(slices, object, len(starts))


def _resolve_ambiguous_matches(findings: pd.DataFrame) -> pd.DataFrame:
    unresolved = findings[findings.doubtful.notna()]
    later_copies = unresolved[
        unresolved.doc_id
        > unresolved.groupby("doubtful", sort=False).doc_id.transform("min")
    ]
    duplicates = pd.concat([findings[findings.doubtful.isna()], later_copies])
    return duplicates.assign(to=duplicates.block)


def _remove_duplicate_spans(block: Block, repeats: pd.DataFrame) -> dict:
    sizes = [len(text) for text in block.texts]
    spans = Spans.merged(
        sizes_to_offsets(sizes), repeats.start.to_numpy(), repeats.end.to_numpy()
    )
    return {
        "kept": spans.cut_from(block.texts),
        "n_bytes": sizes,
        "n_removed": spans.covered(),
        "removed": spans.by_text(),
    }
