"""Test the multi-index search against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, sorted_rows
from tritally.llm import embedding_dedup, queries
from tritally.llm.embedding_dedup import EmbeddingIndex, SearchConfig
from tritally.llm.multi_index import MultiIndex, normalize_rows


def embeddings(spark, ids, vectors):
    columns = pa.array(ids, pa.int64()), pa.array(list(vectors), pa.list_(pa.float64()))
    df = spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))
    return df.withColumns(
        {name: F.lit("extra") for name in ("label", "digest", "n_links")}
    )


def perturb_vectors(rng, vectors, noise_scale):
    return normalize_rows(
        vectors + noise_scale * normalize_rows(rng.standard_normal(vectors.shape))
    )


def brute_force_components(vectors, probing=None):
    """Return link counts and component ids. With ``probing``, use only its candidate pairs."""
    adjacency = vectors @ vectors.T >= 0.95
    if probing:
        cells = probing.index.nearest_cells(vectors, probing.n_cells)
        is_probed = (cells[:, :, None] == cells[:, 0]).any(axis=1) & (
            cells[:, :1] <= cells[:, 0]
        )
        adjacency &= is_probed | is_probed.T
    component_ids = np.arange(len(vectors))
    while (
        component_ids
        != (
            propagated_ids := np.where(adjacency, component_ids, len(vectors)).min(
                axis=1
            )
        )
    ).any():
        component_ids = propagated_ids
    return adjacency.sum(axis=1) - 1, component_ids


def test_traversal_visits_all_cells_in_distance_order():
    vectors = normalize_rows(np.random.default_rng(1).standard_normal((200, 7)))
    index = MultiIndex.fit(vectors, 5)
    centroids = np.array(
        [[*row, *column] for row in index.rows for column in index.columns]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (index.nearest_cells(vectors, 25) == distances.argsort(axis=1)).all()
    assert (index.steps_to(vectors, distances.argmax(axis=1)) == 25).all()


def test_near_threshold_pairs_meet_recall_without_false_positives(spark):
    rng = np.random.default_rng(2)
    originals = normalize_rows(rng.standard_normal((2000, 64)))
    vectors = np.vstack(
        [originals, perturb_vectors(rng, originals, rng.uniform(0.28, 0.36, (2000, 1)))]
    )
    index = EmbeddingIndex(
        embeddings(spark, range(4000), vectors), SearchConfig(cell_size=8)
    )
    _, n_links, component_ids, _ = np.array(sorted_rows(index.near_duplicates())).T
    true_links, true_component_ids = brute_force_components(vectors)
    assert (n_links <= true_links).all() and (component_ids == true_component_ids)[
        n_links > 0
    ].all()
    assert n_links.sum() >= 0.96 * true_links.sum() > 2000
    assert index.probing.measured_recall >= 0.98
    assert index.held_out_recall == pytest.approx(
        n_links.sum() / true_links.sum(), abs=0.03
    )
    assert index.probing.n_cells < index.probing.index.size**2 / 10


@pytest.mark.usefixtures("shuffled_joins")
def test_skewed_cell_is_split_across_tiles_without_double_counting_links(spark):
    rng = np.random.default_rng(3)
    background = normalize_rows(rng.standard_normal((500, 16)))
    dense_cluster = perturb_vectors(rng, np.tile(background[0], (400, 1)), 0.25)
    vectors = np.vstack(
        [background, dense_cluster, np.tile(dense_cluster[0], (300, 1))]
    )
    config = SearchConfig(target_recall=1.0, recall_queries=1000, tile_size=100)
    result_df = EmbeddingIndex(
        embeddings(spark, range(1200), vectors), config
    ).near_duplicates()
    expected = zip(*(column.tolist() for column in brute_force_components(vectors)))
    assert_rows(
        result_df,
        [
            (n, n_links, component_id, n == component_id)
            for n, (n_links, component_id) in enumerate(expected)
        ],
    )


def test_vector_replication_is_bounded_when_grid_row_spans_ten_tiles(spark):
    vectors = np.random.default_rng(4).standard_normal((8000, 32))
    config = SearchConfig(cell_size=20, tile_size=40)
    index = EmbeddingIndex(embeddings(spark, range(8000), vectors), config)
    assert 8000 / index.probing.index.size > 9.5 * config.tile_size
    probes_df = embedding_dedup._build_probes(
        index._points.rows, index.probings, config
    )
    assert (
        embedding_dedup._assign_tiles(probes_df, config.tile_size).count() < 12 * 8000
    )


def test_each_vector_length_is_searched_on_all_dimensions(spark):
    rng = np.random.default_rng(5)
    # The long vectors contain only noise in the 16 dimensions they share with the short vectors.
    long_vectors = normalize_rows(
        rng.standard_normal((150, 48)) * (np.arange(48) >= 16)
    )
    long_vectors = np.vstack([long_vectors, perturb_vectors(rng, long_vectors, 0.1)])
    short_vectors = rng.standard_normal((400, 16))
    for tile_size, indexed_lengths in ((200, [16, 48]), (300, [16])):
        config = SearchConfig(cell_size=2, tile_size=tile_size)
        index = EmbeddingIndex(
            embeddings(spark, range(700), [*long_vectors, *short_vectors]), config
        )
        assert list(index.probings) == indexed_lengths
        result_df = index.near_duplicates().where("vec_id < 300")
        assert_rows(result_df, [(n, 1, n % 150, n < 150) for n in range(300)])


def test_query_finds_injected_near_duplicates_and_reports_recall(spark, tmp_path):
    rng = np.random.default_rng(6)
    originals = normalize_rows(rng.standard_normal((1200, 32)))
    vectors = np.vstack(
        [originals, perturb_vectors(rng, originals[np.arange(600) % 250], 0.15)]
    )
    embeddings(spark, range(1800), vectors).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual_rows = sorted_rows(queries.embedding_near_duplicates(spark, str(tmp_path)))
    _, n_links, component_ids, _, recalls = np.array(actual_rows).T
    probing = EmbeddingIndex(queries.read(spark, str(tmp_path), "embeddings")).probing
    assert np.array_equal(
        (n_links, component_ids), brute_force_components(vectors, probing)
    )
    assert (
        n_links.sum() >= 0.98 * brute_force_components(vectors)[0].sum() > 2000
        and min(recalls) >= 0.98
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        *(
            (20, [1.0, 0.0]),
            (20, [1.0, 0.0]),
            (21, [1e300, 1e298]),
            (None, [1e-300, 0.0]),
        ),
        *(
            (30, [1.0, 0.0, 0.0]),
            (31, [2.0, 0.0, 0.1]),
            (32, [-1.0, 0.0]),
            (None, [0.0, 1.0]),
        ),
    ]
    expected = [
        *((n, 0, n, True) for n in range(12)),
        *(
            (20, 3, 20, True),
            (20, 3, 20, True),
            (21, 3, 20, False),
            (None, 3, 20, False),
        ),
        *(
            (30, 1, 30, True),
            (31, 1, 30, False),
            (32, 0, 32, True),
            (None, 0, None, True),
        ),
    ]
    assert_rows(
        EmbeddingIndex(embeddings(spark, *zip(*rows))).near_duplicates(), expected
    )


@pytest.mark.parametrize("n_rows", [0, 2])
def test_skips_index_for_fewer_than_two_distinct_vectors(spark, n_rows):
    index = EmbeddingIndex(embeddings(spark, range(n_rows), [[1.0]] * n_rows))
    assert index.probing is None
    assert_rows(index.near_duplicates(), [(n, 1, 0, n == 0) for n in range(n_rows)])
