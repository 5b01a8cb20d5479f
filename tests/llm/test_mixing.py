import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from martkit.llm.mixing import mix_sources, plan_mix
from martkit.llm.reports import source_mix
from martkit.session import temporary_settings
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    collect_keeping_clashes,
    edge_case_rows,
    split_words,
    create_documents_df,
    with_clashing_columns,
)
from tests.tables import write_tables

WEIGHTS = {
    "hot": 1.0,
    "rare": 5.0,
    None: 2.0,
    "blank": 1.0,
    "absent": 9.0,
    "unwanted": 0.0,
}


def rows_with_sources():
    sources = ["hot", "hot", None, "hot", "unwanted", "unlisted"]
    rows = [(*row, sources[i % 6]) for i, row in enumerate(edge_case_rows())]
    return [*rows, (5000, "just three words", "rare"), (5001, None, "blank")]


def reference_targets(sizes, weights, share, max_copies):
    targets, remaining = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        scale = remaining / sum(weights[source] for source in uncapped)
        capped = {
            source
            for source in uncapped
            if scale * weights[source] > max_copies * sizes[source]
        }
        if not capped:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: max_copies * sizes[source] for source in capped}
        remaining, uncapped = (
            remaining - sum(targets[source] for source in capped),
            uncapped - capped,
        )
    return targets


def assert_meets_targets(rows, weights, share=1.0, max_copies=3.0):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in group) for source, group in by_source.items()
    }
    for source, target in reference_targets(sizes, weights, share, max_copies).items():
        group, sampling_rate = by_source[source], target / (sizes[source] or 1)
        assert {row["source_size"] for row in group} == {sizes[source]}
        assert all(row["target"] == pytest.approx(target) for row in group)
        assert {row["copies"] for row in group} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert abs(sum(row["copies"] for row in group) - sampling_rate * len(group)) < 1
        sampled_size = sum(row["copies"] * row["size"] for row in group)
        assert abs(sampled_size - target) <= max(row["size"] for row in group)


@pytest.mark.parametrize(
    ("share", "max_copies"), [(1.0, 3.0), (0.02, 1.5), (50.0, 2.0)]
)
def test_plan_meets_targets_on_edge_cases(spark, as_if_large, share, max_copies):
    documents = with_clashing_columns(
        create_documents_df(spark, rows_with_sources(), "source string")
    )
    rows = collect_keeping_clashes(plan_mix(documents, WEIGHTS, share, max_copies))
    assert len(rows) == len(rows_with_sources())
    assert all(row["size"] == len(split_words(row["text"])) for row in rows)
    assert_meets_targets(rows, WEIGHTS, share, max_copies)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    documents = spark.range(400).select(
        F.col("id").alias("doc_id"),
        F.lit("a tie").alias("text"),
        F.lit("hot").alias("source"),
    )
    planned_copies = {
        row.doc_id: row.copies for row in plan_mix(documents, WEIGHTS, 1.37).collect()
    }
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "17"}):
        mixed_df = mix_sources(documents.repartition(5), WEIGHTS, 1.37)
        assert mixed_df.columns == documents.columns
        assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies
    reseeded_df = mix_sources(documents, WEIGHTS, 1.37, seed=1)
    assert Counter(row.doc_id for row in reseeded_df.collect()) != planned_copies


def test_report_weights_sources_in_code_point_order_without_python_udfs(
    spark, tmp_path
):
    sources = ["Z", "a", "é", "￿", "\U0001f600", None]
    rows = [(i, "word " * (1 + i % 40), None, sources[i % 6]) for i in range(300)]
    report = source_mix(spark, write_tables(tmp_path, documents=rows))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(report)
    )
    actual = report.collect()
    assert_meets_targets(actual, dict(zip(sources, [1, 2, 3, 1, 2, 3])))
    assert all(row.taken == row.size * row.copies for row in actual)


def test_empty_table(spark):
    assert (
        mix_sources(create_documents_df(spark, [], "source string"), WEIGHTS).collect()
        == []
    )
