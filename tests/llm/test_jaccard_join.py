"""Test the prefix-tree Jaccard join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from schoolmark.llm import jaccard_join, prefix_tree
from schoolmark.llm.jaccard_join import drop_near_duplicates, link_similar
from schoolmark.llm.prefix_tree import OrderedSet, PrefixTree
from tests.helpers import assert_same_rows, rows_of
from tests.llm.by_hand import compute_similarity_components
from tests.llm.corpora import corpus, edge_case_rows, generate_prose, random_words


def generate_chained_near_duplicates(seed, n_texts, n_words):
    """Generate texts that each edit up to two words of an earlier text, so similarity links form chains."""
    rng = random.Random(seed)
    vocabulary = random_words(rng, 30)
    texts = [rng.choices(vocabulary, k=n_words)]
    while len(texts) < n_texts:
        words, position = list(rng.choice(texts)), rng.randrange(n_words)
        words[position : position + rng.randrange(3)] = rng.choices(
            vocabulary, k=rng.randrange(3)
        )
        texts.append(words)
    return [" ".join(words) for words in texts]


def generate_variants(seed, n_texts, n_edits, n_words=400):
    """Generate copies of a text, each with `n_edits` random words replaced by position-specific tokens."""
    rng = random.Random(seed)
    words = generate_prose(seed, n_words).split()
    edit_positions = (set(rng.sample(range(n_words), n_edits)) for _ in range(n_texts))
    return [
        " ".join(
            f"other{index}" if index in positions else word
            for index, word in enumerate(words)
        )
        for positions in edit_positions
    ]


def assert_matches_reference(spark, rows, width, threshold, **options):
    expected = compute_similarity_components(rows, width, threshold)
    extra_columns_preserved = "_digest = 'extra' AND _key = 'extra'"

    components_df = link_similar(
        corpus(spark, rows), width, threshold, **options
    ).where(extra_columns_preserved)
    link_counts_df = link_similar(
        corpus(spark, rows), width, threshold, count_links=True, **options
    ).where(extra_columns_preserved)

    assert_same_rows(
        components_df.select("doc_id", "n_shingles", "component_id"),
        [(*row[:2], row[3]) for row in expected],
    )
    assert_same_rows(
        link_counts_df.select("doc_id", "n_shingles", "n_links", "component_id"),
        expected,
    )


@pytest.fixture
def dealt(monkeypatch):
    """Capture the DataFrames of shingle sets that `deal_to_tasks` distributes to tasks."""
    original_fn = jaccard_join.deal_to_tasks
    captured_dfs = []
    monkeypatch.setattr(
        jaccard_join,
        "deal_to_tasks",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[-1],
    )
    return captured_dfs


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(1)])
def test_prefix_tree_finds_similar_pairs_with_eligible_first_common_token(
    monkeypatch, threshold
):
    monkeypatch.setattr(prefix_tree, "MAX_FLAGS", 450)
    rng = random.Random(0)
    token_lists = [sorted(rng.sample(range(9), rng.randint(1, 8))) for _ in range(200)]
    sets = [
        OrderedSet(np.array(tokens), len(tokens) + rng.randrange(2))
        for tokens in token_lists
    ]
    is_eligible = np.arange(9) % 3 != 1

    matches = PrefixTree(sets[:120]).similar(sets[80:], threshold, is_eligible)

    assert sorted((a, b + 80) for a, neighbors in matches for b in neighbors) == [
        (a, b)
        for a in range(120)
        for b in range(80, 200)
        if (common := set(token_lists[a]) & set(token_lists[b]))
        and is_eligible[min(common)]
        and len(common) >= threshold * (sets[a].size + sets[b].size - len(common))
    ]


def test_matches_reference_on_edge_cases(spark):
    words = random_words(random.Random(1), 12)
    long_text = generate_prose(2, 40_000)
    boundary_rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:11])),
        (3, " ".join(words[:10])),
    ]
    short_rows = [
        (4, "Two  words"),
        (5, "two\nWORDS "),
        (6, "two"),
        (7, "É"),
        (8, "é"),
        (None, "no id"),
        (None, "No id"),
    ]
    rows = [
        *boundary_rows,
        *short_rows,
        *edge_case_rows(generate_prose(3), long_text),
        (9, long_text[5000:]),
        (10, long_text[:90_000]),
    ]

    assert_matches_reference(spark, rows, 3, 0.9)


@pytest.mark.parametrize(
    ("width", "similarity", "chunk_tokens"), [(5, 0.8, 4000), (2, 0.7, 1000)]
)
def test_chunking_skewed_cells_does_not_change_result(
    spark, width, similarity, chunk_tokens
):
    texts = (
        generate_chained_near_duplicates(1, 150, 60)
        + generate_chained_near_duplicates(2, 40, 25)
        + generate_chained_near_duplicates(1, 1, 60) * 100
    )

    assert_matches_reference(
        spark,
        list(enumerate(reversed(texts))),
        width,
        similarity,
        chunk_tokens=chunk_tokens,
    )


def test_template_variants_link_directly_transitively_or_not_at_all(spark):
    def fill_template(template, n_texts):
        return [f"{template} number{index}" for index in range(n_texts)]

    direct = generate_prose(1, 30)
    transitive = generate_prose(2, 9)
    unlinked = generate_prose(3, 9)
    texts = [
        *fill_template(direct, 5),
        *fill_template(direct, 2),
        *fill_template(transitive, 4),
        transitive,
        *fill_template(unlinked, 4),
        *fill_template(unlinked, 1),
    ]

    assert_matches_reference(spark, list(enumerate(texts)), 5, 0.8)


def test_links_many_templated_pages_without_pairwise_comparisons(spark):
    pages_df = spark.range(50_000).select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit(generate_prose(1, 30)), "id").alias("text"),
    )

    linked_df = link_similar(pages_df, count_links=True)

    assert rows_of(linked_df.groupBy("n_links", "component_id").count()) == [
        (49_999, 0, 50_000)
    ]


def test_component_spanning_many_chunks_is_merged_with_bounded_replication(
    spark, dealt
):
    linked_df = link_similar(
        corpus(spark, enumerate(generate_variants(1, 2000, 3))),
        3,
        0.9,
        chunk_tokens=8000,
    )

    assert rows_of(linked_df.groupBy("component_id").count()) == [(0, 2000)]
    assert sum(df.count() for df in dealt) < 20 * 2000


def test_cross_component_pass_finds_links_missed_by_adjacent_chunks(spark, dealt):
    texts = generate_variants(1, 250, 3, 60) + [
        f"{text} {generate_prose(2, 12)}" for text in generate_variants(1, 200, 2, 60)
    ]
    rows = list(enumerate(texts))

    linked_df = link_similar(corpus(spark, rows), 2, 0.85, chunk_tokens=1500)

    expected = [
        (doc_id, component_id)
        for doc_id, *_, component_id in compute_similarity_components(rows, 2, 0.85)
    ]
    assert_same_rows(linked_df.select("doc_id", "component_id"), expected)
    assert (
        len(dealt) == 2
        and 2 < len({component_id for _, component_id in expected}) < 250
    )


def test_extended_copies_similar_only_to_original_are_distributed_once(spark, dealt):
    rng = random.Random(0)
    original = generate_prose(1, 300).split()
    texts = [" ".join(original)]
    for copy_id in range(4000):
        edits = {
            rng.randrange(start, start + 140): f"edit{copy_id}" for start in (5, 155)
        }
        comment = [f"comment{copy_id}-{index}" for index in range(14)]
        texts.append(
            " ".join(
                [
                    *(edits.get(index, word) for index, word in enumerate(original)),
                    *comment,
                ]
            )
        )

    linked_df = link_similar(
        corpus(spark, enumerate(texts)), 3, 0.9, chunk_tokens=10_000, count_links=True
    )

    assert rows_of(linked_df.groupBy("n_links", "component_id").count()) == [
        (1, 0, 4000),
        (4000, 0, 1),
    ]
    assert dealt[0].count() < 4200


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_prose(1, 200)
    rows = [
        (7, text),
        (3, text + " More."),
        (3, text + " More."),
        (None, text),
        (None, generate_prose(2)),
        (None, generate_prose(2)),
    ]
    docs_df = corpus(
        spark,
        [
            *rows,
            (4, generate_prose(3)),
            (4, generate_prose(4)),
            (5, None),
            (6, None),
            (8, " "),
        ],
    )

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [
            rows[1],
            rows[4],
            (4, generate_prose(3)),
            (4, generate_prose(4)),
            (5, None),
            (6, None),
            (8, " "),
        ],
    )


def test_extra_columns_break_ties_on_id_and_text(spark):
    docs_df = corpus(
        spark, [(1, generate_prose(1), source) for source in "mzaq"], "source string"
    )

    assert rows_of(drop_near_duplicates(docs_df), "source") == [("a",)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")], [(1, "alone")]])
def test_handles_corpus_with_no_candidate_pairs(spark, rows):
    assert_matches_reference(spark, rows, 5, 0.8)
