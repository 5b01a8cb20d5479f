"""Several passes over a corpus that is shuffled only once, into blocks of a few megabytes.

Finding repeats takes a key for every few words, far more than is worth shuffling one row at a time.
A pass therefore returns its records as a pandas table with a group number in ``to``, and all
records from one block to one group travel in a single row of arrays. The group's answers come back
the same way and are cogrouped with the block, so texts are never joined on a key that may be hot.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from martkit.llm.corpus import as_bytes
from martkit.llm.spans import run_starts
from martkit.session import task_count

BLOCK_BYTES = 8 * 2**20
MAX_ID = np.iinfo(np.int64).max
_MIN_BLOCK_BYTES = 2**19
_ROW_BYTES = 64
# Once every core has work, a task takes this many blocks in turn. They share its sort buffers,
# shuffle files and output file.
_BLOCKS_PER_TASK = 6
# Beyond this multiple of the session's shuffle width, a task takes more blocks still.
_MAX_WAVES = 16


@dataclass(frozen=True)
class Block:
    """The documents of block ``number`` of ``count``, in the same order in every pass."""

    number: int
    count: int
    rows: pa.Table

    @classmethod
    def of(cls, rows: pa.Table, count: int) -> Block:
        ordered = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(rows["block"][0].as_py(), count, ordered)

    @cached_property
    def texts(self) -> list[bytes]:
        return self.rows["text"].to_pylist()

    @property
    def doc_ids(self) -> np.ndarray:
        return self.rows["doc_id"].to_numpy()

    def addressed(self, hashes: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
        """Records for the groups that ``hashes`` choose, with 32 more bits of each as ``key``."""
        groups = (hashes >> np.uint64(32)) * np.uint64(self.count) >> np.uint64(32)
        address = {"to": groups.astype(np.int32), "key": hashes.astype(np.int32)}
        return pd.DataFrame(address | columns, copy=False)

    def answered(self, hashes: np.ndarray, answers: pd.DataFrame) -> np.ndarray:
        """For each hash that was `addressed`, its row in ``answers``, or -1 if none came back."""

        def whole(groups: pd.Series, keys: pd.Series) -> pa.Array:
            return pa.array((groups.to_numpy(np.int64) << 32) + keys.to_numpy(np.int64))

        asked = self.addressed(hashes)
        rows = pc.index_in(
            whole(asked.to, asked.key), whole(answers.sender, answers.key)
        )
        return rows.fill_null(-1).to_numpy()


@dataclass(frozen=True)
class PartitionedCorpus:
    """A corpus dealt into ``count`` blocks by a hash of each document's id and text."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, documents: DataFrame, block_bytes: int) -> PartitionedCorpus:
        rows = documents.select(
            F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_ID)).alias("doc_id"),
            as_bytes("text").alias("text"),
            F.struct("*").withField("text", F.lit("")).alias("row"),
        )
        size = rows.agg(F.sum(F.length("text") + _ROW_BYTES)).first()[0] or 1
        for_all_cores = min(
            task_count(documents.sparkSession), size // _MIN_BLOCK_BYTES
        )
        count = max(math.ceil(size / block_bytes), for_all_cores)
        block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int")
        return cls(rows.withColumn("block", block), count)

    def scan(
        self,
        step: Callable[..., pd.DataFrame],
        columns: str,
        answers: DataFrame | None = None,
    ) -> DataFrame:
        """Send the records that ``step`` makes of each `Block`, and of its ``answers`` if given."""
        struct = _message_schema(columns)
        count = self.count
        schema = to_arrow_schema(struct)

        def alone(rows: pa.Table) -> pa.Table:
            block = Block.of(rows, count)
            return _pack_messages(step(block), block.number, schema)

        def with_answers(rows: pa.Table, bundles: pa.Table) -> pa.Table:
            block = Block.of(rows, count)
            return _pack_messages(
                step(block, _unpack_messages(bundles)), block.number, schema
            )

        if answers is None:
            return self._by("block", self.rows).applyInArrow(alone, struct)
        return self._cogroup(answers, with_answers, struct)

    def gather(
        self,
        step: Callable[[pd.DataFrame], pd.DataFrame],
        columns: str,
        sent: DataFrame,
    ) -> DataFrame:
        """Send on what ``step`` makes of each group's records, which name their ``sender``."""
        struct = _message_schema(columns)
        schema = to_arrow_schema(struct)

        def answer(bundles: pa.Table) -> pa.Table:
            return _pack_messages(
                step(_unpack_messages(bundles)), bundles["to"][0].as_py(), schema
            )

        return self._by("to", sent).applyInArrow(answer, struct)

    def finish(
        self,
        step: Callable[[Block, pd.DataFrame], dict],
        columns: str,
        answers: DataFrame,
    ) -> DataFrame:
        """Each document's ``row``, with the ``columns`` that ``step`` works out for its block."""
        struct = StructType([self.rows.schema["row"], *StructType.fromDDL(columns)])
        schema = to_arrow_schema(struct)
        count = self.count

        def results(rows: pa.Table, bundles: pa.Table) -> pa.Table:
            block = Block.of(rows, count)
            found = step(block, _unpack_messages(bundles))
            return pa.table({"row": block.rows["row"], **found}, schema=schema)

        return self._cogroup(answers, results, struct)

    def _by(self, number: str, rows: DataFrame) -> GroupedData:
        width = task_count(rows.sparkSession)
        waves = min(math.ceil(self.count / (_BLOCKS_PER_TASK * width)), _MAX_WAVES)
        return rows.repartitionById(min(self.count, waves * width), number).groupBy(
            number
        )

    def _cogroup(
        self, answers: DataFrame, function: Callable, struct: StructType
    ) -> DataFrame:
        both = self._by("block", self.rows).cogroup(self._by("to", answers))
        return both.applyInArrow(function, struct)


def _message_schema(columns: str) -> StructType:
    lists = [
        StructField(one.name, ArrayType(one.dataType))
        for one in StructType.fromDDL(columns)
    ]
    return StructType([*StructType.fromDDL("to int, sender int"), *lists])


def _pack_messages(records: pd.DataFrame, sender: int, schema: pa.Schema) -> pa.Table:
    order = np.argsort(records.to.to_numpy(), kind="stable")
    groups = records.to.to_numpy()[order]
    firsts = run_starts(groups)
    offsets = np.append(firsts, len(groups)).astype(np.int32)
    columns = {"to": groups[firsts], "sender": np.full(len(firsts), sender)}
    for field in list(schema)[len(columns) :]:
        values = pa.array(records[field.name].to_numpy()[order], field.type.value_type)
        columns[field.name] = pa.ListArray.from_arrays(offsets, values)
    return pa.table(columns, schema=schema)


def _unpack_messages(bundles: pa.Table) -> pd.DataFrame:
    lists = bundles.drop_columns(["to", "sender"])
    columns = {
        name: pc.list_flatten(lists[name]).to_numpy() for name in lists.column_names
    }
    senders = np.repeat(
        bundles["sender"].to_numpy(), pc.list_value_length(lists[0]).to_numpy()
    )
    return pd.DataFrame({"sender": senders, **columns}, copy=False)
