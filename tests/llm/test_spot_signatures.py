import re
from itertools import cycle

import pytest

from martkit.llm.spot_matching import spot_signature_groups
from martkit.llm.spot_signatures import (
    ANCHORS,
    STOP_WORDS,
    SpotSignatures,
    compare_texts,
    jaccard_similarity,
)
from martkit.reporting import create_local_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    ascii_lower,
    collect_keeping_clashes,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    min_component_ids,
    create_documents_df,
    with_clashing_columns,
)


def reference_signatures(text, chain_length=4, distance=1):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    anchors = set(ANCHORS.split())
    stop_words = {*ANCHORS.split(), *STOP_WORDS.split()}
    anchor_positions = [i for i, word in enumerate(words) if word in anchors] or range(
        len(words)
    )
    signatures = set()
    for start in {0, *anchor_positions} if words else ():
        following = (
            words[i] for i in range(start + 1, len(words)) if words[i] not in stop_words
        )
        content_words = [
            word for _, word in zip(range(chain_length * distance), following)
        ]
        signatures.add((words[start], *content_words[distance - 1 :: distance]))
    return frozenset(signatures)


def jaccard(left, right):
    overlap = len(left & right)
    return overlap / (len(left) + len(right) - overlap) if left or right else 1.0


def generate_article(seed, num_words):
    fillers = cycle(["The ", "of ", "is ", "", "", "", ""])
    return " ".join(
        filler + word
        for filler, word in zip(fillers, generate_text(seed, num_words).split())
    )


def article_rows():
    texts = [
        apply_random_edits(generate_article(seed % 3, 150), seed, seed % 9)
        for seed in range(45)
    ]
    texts += [
        generate_article(7, num_words)
        for num_words in (20, 25, 31, 39, 70, 87, 88, 200)
    ]
    return list(enumerate(texts, 2000))


@pytest.mark.parametrize(("chain", "distance"), [(4, 1), (2, 3)])
def test_similarity_matches_reference_on_edge_cases(spark, chain, distance):
    rows = edge_case_rows() + article_rows()
    pairs = [(*row, other[1]) for row, other in zip(rows, rows[3:] + rows[:3])]
    documents = with_clashing_columns(create_documents_df(spark, pairs, "other string"))
    result = compare_texts(
        documents, "other", signatures=SpotSignatures(chain, distance)
    )
    signature_sets = {
        text: reference_signatures(text, chain, distance) for _, text in rows
    }
    fingerprints = {}
    for row in collect_keeping_clashes(result):
        expected = jaccard(signature_sets[row["text"]], signature_sets[row["other"]])
        assert (row["near_other"], row["matches_other"]) == (expected, expected >= 0.8)
        assert len(row["fingerprint"]) == len(signature_sets[row["text"]])
        for text_col, fingerprint_col in (
            ("text", "fingerprint"),
            ("other", "other_fingerprint"),
        ):
            assert (
                fingerprints.setdefault(row[text_col], row[fingerprint_col])
                == row[fingerprint_col]
            )


def test_similarity_is_robust_to_page_boilerplate(spark):
    text = generate_article(1, 200)
    page = f"Home | News | {generate_text(2, 150)} | {text} | {generate_text(3, 150)} | Contact"
    result = compare_texts(
        create_documents_df(spark, [(1, text, page)], "page string"), "page"
    )
    assert result.first().near_page > 0.9


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_length_pruning_has_no_false_negatives(spark, threshold):
    sizes = [(short, long) for long in range(41) for short in range(long + 1)]
    rows = [
        (short, long, list(range(short)), list(range(long))) for short, long in sizes
    ]
    pairs = create_local_df(
        spark, rows, "short int, long int, a array<bigint>, b array<bigint>"
    )
    matches = pairs.filter(jaccard_similarity("a", "b", threshold).isNotNull()).select(
        "short", "long"
    )
    assert_rows_equal(
        matches, [(a, b) for a, b in sizes if not b or a / b >= threshold]
    )


def test_groups_match_all_pairs_reference(spark, as_if_large):
    rows = edge_case_rows() + article_rows()
    ids = [row[0] for row in rows]
    signature_sets = [reference_signatures(row[1]) for row in rows]
    components = min_component_ids(
        ids, signature_sets, lambda *pair: jaccard(*pair) >= 0.8
    )
    groups = spot_signature_groups(
        with_clashing_columns(create_documents_df(spark, rows))
    )
    assert_rows_equal(groups, zip(ids, map(len, signature_sets), components))


def test_empty_table(spark):
    assert spot_signature_groups(create_documents_df(spark, [])).collect() == []
