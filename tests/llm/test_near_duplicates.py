import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from statlas.llm import queries, sql, superminhash, verification
from statlas.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from statlas.llm.pools import rare_shingle_buckets
from statlas.llm.union_find import connected_components
from tests.comparison import assert_rows
from tests.llm.corpus import DOCS_SCHEMA, LONG_TEXT, prose, sql_rows


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(texts: list[str], shingle_words: int) -> list[tuple]:
    shingles = [
        {
            tuple(words[pos : pos + shingle_words])
            for pos in range(len(words) - shingle_words + 1)
        }
        for words in map(str.split, texts)
    ]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    return [
        (node, len(shingles[node]), root)
        for node, root in reference_connected_components(
            range(len(shingles)), edges
        ).items()
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.random()}"
    return " ".join(words)


def test_query_matches_reference_sql(spark, small_dir):
    assert_rows(
        queries.near_duplicate_groups(spark, small_dir),
        sql_rows(small_dir, sql.NEAR_DUPLICATE_GROUPS),
    )


def test_early_termination_does_not_change_signature(monkeypatch):
    monkeypatch.setattr(superminhash, "ELEMENTS_AT_ONCE", 64)
    sets = [
        np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
        for size in (1, 0, 300, 3, 20)
    ]
    for elements, signature in zip(sets, superminhash.compute_signatures(sets, 16)):
        expected = [2**64 - 1] * 16
        for element in elements:
            slots = list(range(16))
            for rank in range(16):
                [value], [swap_index] = superminhash.draw_values_and_swaps(
                    np.array([element]), rank, 16
                )
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                expected[slots[rank]] = min(expected[slots[rank]], int(value))
        assert signature.tolist() == expected


def test_signatures_estimate_similarity_with_less_variance_than_minhash():
    unions = np.random.default_rng(0).integers(2**64, size=(600, 60), dtype=np.uint64)
    left, right = (
        superminhash.compute_signatures(list(sets), 128)
        for sets in (unions[:, :45], unions[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / 128


@pytest.mark.parametrize(
    ("block_bytes", "few_stray_blocks"), [(2**22, 4), (80_000, 0), (80_000, 100)]
)
def test_large_clusters_chains_and_shared_passages_match_brute_force(
    docs, block_bytes, few_stray_blocks, many_partitions, monkeypatch
):
    monkeypatch.setattr(verification, "FEW_STRAY_BLOCKS", few_stray_blocks)
    rng = random.Random(0)
    base_text = prose(0, 120).lower()
    texts = [base_text] * 60 + [
        apply_random_edits(base_text, rng.randint(1, 9), rng) for _ in range(200)
    ]
    texts += [
        f"{base_text} {prose(seed, 25 + seed).lower()}" for seed in range(1, 30)
    ] + [prose(99, 120).lower()]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 4, rng))
    rng.shuffle(texts)
    assert_rows(
        group_near_duplicates(docs(*texts), shingle_words=3, block_bytes=block_bytes),
        brute_force_clusters(texts, 3),
    )


@pytest.fixture
def seated(monkeypatch) -> dict[str, list[list[int]]]:
    """Record the document IDs assigned to each within-block and cross-block verification pass."""
    passes = {"_block_seats": [], "_stray_seats": []}

    def make_spy(name: str):
        original = getattr(verification, name)

        def spy(*args):
            assignments_df = original(*args)
            passes[name].append(
                [row.id for row in assignments_df.select("id").collect()]
            )
            return assignments_df

        return spy

    for name in passes:
        monkeypatch.setattr(verification, name, make_spy(name))
    return passes


@pytest.mark.parametrize("own_words", [20, 40])
def test_documents_sharing_only_boilerplate_are_not_compared_across_blocks(
    docs, seated, own_words
):
    texts = [
        f"{prose(0, 120)} {prose(seed, own_words)}".lower() for seed in range(1, 150)
    ]
    texts.append(f"{texts[0]} postscript")
    assert_rows(
        group_near_duplicates(docs(*texts), block_bytes=40_000),
        brute_force_clusters(texts, 5),
    )
    assert sorted(seated["_block_seats"][1]) == [0, 149] and not seated["_stray_seats"]


def test_clusters_sharing_boilerplate_are_verified_separately(
    docs, seated, monkeypatch
):
    monkeypatch.setattr(verification, "FEW_STRAY_BLOCKS", 0)
    base_texts = [f"{prose(0, 120)} {prose(seed, 30)}".lower() for seed in range(1, 41)]
    texts = [
        f"{base_text} print{copy_index}"
        for copy_index in range(8)
        for base_text in base_texts
    ]
    assert_rows(
        group_near_duplicates(docs(*texts), block_bytes=40_000),
        brute_force_clusters(texts, 5),
    )
    assert (
        sorted(seated["_block_seats"][1]) == list(range(len(texts)))
        and not seated["_stray_seats"]
    )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similar_texts_of_any_length_share_a_rare_shingle(docs, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(14)]
    texts = [
        rng.choices(vocabulary, range(14, 0, -1), k=rng.randint(1, 20))
        for _ in range(200)
    ]
    entries = rare_shingle_buckets(
        docs(*map(" ".join, texts)).toDF("id", "text"), 1, Fraction(percent, 100)
    ).collect()
    buckets = [
        {entry.bucket for entry in entries if entry.id == doc_id}
        for doc_id in range(len(texts))
    ]
    pairs = combinations(enumerate(map(set, texts)), 2)
    similar_pairs = [
        (a, b)
        for (a, left), (b, right) in pairs
        if 100 * len(left & right) >= percent * len(left | right)
    ]
    assert similar_pairs and all(buckets[a] & buckets[b] for a, b in similar_pairs)


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(docs):
    texts = [
        "a b c d e f",
        "A b\tc d  e",
        "p q r s t u v",
        "p q r s t",
        "one",
        "ONE",
        "é",
        "É",
    ]
    expected = [
        (0, 5, 0),
        (1, 4, 0),
        (2, 6, 2),
        (3, 4, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 7),
    ]
    assert_rows(group_near_duplicates(docs(*texts), shingle_words=2), expected)


def test_handles_edge_case_rows(odd_docs, table):
    extra_df = table(
        DOCS_SCHEMA,
        (60, f"{LONG_TEXT} and more"),
        (61, "the same row."),
        (None, "The same row."),
    )
    corpus_df = odd_docs.unionByName(extra_df, allowMissingColumns=True)
    root_rows = [(doc_id, doc_id) for doc_id in (*range(8), 50, 50, None, None)]
    assert_rows(
        group_near_duplicates(corpus_df).drop("n_shingles"),
        [*root_rows, (60, 7), (61, 50)],
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (*range(8), 50, None, None)],
    )


def test_empty_input_returns_no_rows(docs):
    assert group_near_duplicates(docs()).count() == 0


def test_connected_components_of_path_and_large_star_graphs_across_tasks(table):
    rng = random.Random(0)
    shuffled = rng.sample(range(300), 300)
    edges = [
        *zip(shuffled, shuffled[1:]),
        *((node, node + 1) for node in range(300, 600)),
        (-5, -5),
    ]
    edges += [(1000, node) for node in range(700, 1400)] + [
        (2000 + node, 2000 + node // 2 * 2) for node in range(50)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        table("one bigint, other bigint", *edges), links_per_task=200
    )
    assert_rows(
        result_df, [(node, root) for node, root in expected.items() if node != root]
    )
