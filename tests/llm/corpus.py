"""Small test corpora. All texts and ids are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.reporting import create_local_df
from martkit.session import temporary_settings

# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = (
    "row block to sender cell before slice hash one draw count each expected weight level place "
    "identity group repeat digest earlier cut label col"
).split() + ["a.b", "With Space"]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra so tü vé 語"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with words randomly replaced, inserted or deleted."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"edit{seed}x{edit}"][
            : rng.randint(0, 1)
        ]
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return exact and near duplicates, a passage shared by a third of the rows, and edge cases."""
    original = generate_text(1, 300)
    passage = generate_text(2, 60)
    long_text = generate_text(3, 30_000)
    texts = [
        *(
            None,
            None,
            "",
            " \t\n\x0b\x0c\r",
            "one",
            "!!! ... 123",
            "\x00\x1f \x85 \xa0  ",
        ),
        *[original] * 5,
        *(apply_random_edits(original, seed, 3) for seed in range(8)),
        original.replace(" ", " \n\t"),
        original.upper(),
        *(
            f"{generate_text(seed, seed % 23)} {passage} {generate_text(-seed, 9)}"
            for seed in range(100, 130)
        ),
        *(generate_text(seed, 80) for seed in range(200, 220)),
        long_text,
        f"{generate_text(4, 20)} {long_text[90_000:100_000]}",
        " ".join([generate_text(5, 40), generate_text(6, 7), generate_text(5, 40)]),
        *(
            "ha " * 3000,
            "ha " * 36,
            "a" * 9000,
            "a" * 50,
            "ab" * 25,
            "語" * 40,
            "é" + "語" * 17,
        ),
    ]
    ids = random.Random(0).sample(range(-50, 1000), len(texts))
    duplicate_row = (2**62, generate_text(7, 70))
    id_edge_cases = [
        duplicate_row,
        duplicate_row,
        (ids[20], generate_text(8, 50)),
        (None, passage),
        (None, None),
    ]
    return [*zip(ids, texts), *id_edge_cases]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns in ``extra_schema``."""
    return create_local_df(
        spark,
        rows,
        ", ".join(filter(None, ["doc_id bigint, text string", extra_schema])),
    )


def with_clashing_columns(documents: DataFrame) -> DataFrame:
    nested = F.struct(
        F.array(F.lit(1.5)).alias("list"), F.create_map(F.lit("k"), F.lit(2))
    )
    extra_columns = {"time": F.lit(datetime(2021, 3, 4, tzinfo=UTC)), "nested": nested}
    return documents.withColumns(
        {name: F.lit(name) for name in CLASHING_NAMES} | extra_columns
    )


def collect_keeping_clashes(result: DataFrame) -> list[dict]:
    """Collect the rows, asserting that the columns from `with_clashing_columns` are unchanged."""
    rows = result.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CLASHING_NAMES)
    assert all(row["time"].day == 4 and row["nested"]["list"] == [1.5] for row in rows)
    return rows


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def consecutive_ranges(positions: set[int]) -> list[dict]:
    """Group consecutive positions into maximal half-open ranges."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def connected_components(values: Iterable, has_edge) -> dict:
    """Map each distinct value to its connected component, using brute-force pairwise comparison."""
    components = {value: frozenset([value]) for value in values}
    for left, right in combinations(list(components), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def min_component_ids(
    ids: Sequence[int | None], values: Sequence, has_edge
) -> list[int | None]:
    """Return the smallest non-null id in each row's component (see `connected_components`)."""
    components = connected_components(values, has_edge)
    rows_with_id = [
        (doc_id, value) for doc_id, value in zip(ids, values) if doc_id is not None
    ]
    return [
        min(
            (i for i, other in rows_with_id if other in components[value]), default=None
        )
        for value in values
    ]


def same_rows(actual: Iterable, expected: Iterable) -> bool:
    return sorted(map(repr, actual)) == sorted(map(repr, expected))


def collect_with_max_task_rows(build_df, spark):
    """Run ``build_df()`` on 16 tasks without broadcasts; return its rows and max rows per task."""
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        rows = build_df().selectExpr("*", "spark_partition_id() AS task").collect()
    return rows, max(Counter(row.task for row in rows).values())
