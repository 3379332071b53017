import math

import numpy as np
import pytest

from tablesmith.execution import create_local_df
from tablesmith.llm.embedding_dedup import SortedProjections
from tablesmith.llm.queries import embedding_groups
from tests.data import assert_rows, collect_tuples
from tests.llm.corpus import read_parquet_rows, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_groups(rows, threshold: float = 0.98) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*sorted(rows)))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    components = ids
    while (
        (next_components := np.where(adjacency, components, ids.max()).min(axis=1))
        != components
    ).any():
        components = next_components
    return list(zip(ids, adjacency.sum(axis=1) - 1, components, ids == components))


@pytest.fixture(scope="module")
def planted():
    """Generate embeddings with known near-duplicates.

    Includes isolated vectors, pairs near the similarity threshold, a transitive chain,
    exact duplicates, a dense cluster with outliers, and a sparse cluster.
    """
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(500, 24))
    centroids = rng.normal(size=(3, 24))
    angles = np.arange(25)[:, None] * 0.15
    vectors = [
        *base_vectors,
        *base_vectors[:150] + rng.normal(size=(150, 24)) * 0.2,
        *np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1],
        *np.repeat(base_vectors[:3], [400, 2, 40], axis=0),
        *centroids[0]
        + rng.normal(size=(500, 24))
        * rng.choice([0.01, 0.01, 0.01, 0.1, 0.2], (500, 1)),
        *np.repeat(
            centroids[1] + rng.normal(size=(200, 24)) * 0.14,
            rng.integers(1, 3, 200),
            axis=0,
        ),
    ]
    ids = rng.permutation(len(vectors)).tolist()
    return [
        (vec_id, vector.tolist(), int(vec_id % 7 == 0))
        for vec_id, vector in zip(ids, vectors)
    ]


def test_embedding_groups_match_all_pairs_reference(spark, corpus_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_parquet_rows(corpus_dir, "embeddings")
    ]
    assert_rows(embedding_groups(spark, corpus_dir), reference_groups(rows))


def test_low_recall_search_is_partition_invariant_and_never_overcounts_neighbors(
    spark, planted
):
    low_recall_search = SortedProjections(window=3, miss_rate=0.5)
    df = create_local_df(spark, planted, EMBEDDING_SCHEMA)
    results = []
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.execution.arrow.maxRecordsPerBatch",
    )
    for config_values in ((23, 2), tuple(map(spark.conf.get, config_keys))):
        for key, value in zip(config_keys, config_values):
            spark.conf.set(key, value)
        results.append(sorted(collect_tuples(low_recall_search.groups(df))))
    missed_neighbors = [
        exact[1] - row[1] for row, exact in zip(results[0], reference_groups(planted))
    ]
    assert results[0] == results[1] and min(missed_neighbors) == 0 < max(
        missed_neighbors
    )


def test_deduplication_handles_edge_case_embeddings(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1e300, 1e300], 1),
        (2, [1e-300, 1e-300], 1),
        (3, [1.0, 1.0], 1),
        (3, [1.0, 1.0], 1),
        (3, None, 1),
    ]
    rows += [
        (4, [1.0, 1.0], None),
        (5, [1.0, 1.0], None),
        (6, [1.0, 1.0, 0.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    rows += [(7, [1.0] * 5000, 2), (8, [2.0] * 5000, 2), (9, [-1.0, -1.0], 1)]
    df = with_conflicting_columns(create_local_df(spark, rows, EMBEDDING_SCHEMA))
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (4, 5, 6, 9, *range(100, 112))
    ]
    expected_grouped = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (7, 1, 7, True),
        (8, 1, 7, False),
    ]
    assert_rows(SortedProjections().groups(df), expected_singletons + expected_grouped)
    assert SortedProjections().groups(df.limit(0)).collect() == []
    deduplicated_df = SortedProjections().drop_near_duplicates(
        df.filter("vec_id < 100"), label=None
    )
    assert deduplicated_df.columns == df.columns and sorted(
        row.vec_id for row in deduplicated_df.collect()
    ) == [1, 6, 7, 9]
