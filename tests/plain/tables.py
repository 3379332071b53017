"""Reference implementations of encoding, split checks, metrics and k-NN in pandas and NumPy."""

import math
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd

from tablesmith.stays import HOSPITAL, KEY, TARGET


def to_category_strings(column) -> list[str]:
    return ["nan" if pd.isna(value) else str(value) for value in column]


def ordinal_encode(
    fit_df: pd.DataFrame, transform_df: pd.DataFrame, columns
) -> np.ndarray:
    encoded = []
    for column in columns:
        vocabulary = {
            token: code
            for code, token in enumerate(
                sorted({*to_category_strings(fit_df[column]), "UNK"})
            )
        }
        encoded.append(
            [
                vocabulary.get(token, vocabulary["UNK"])
                for token in to_category_strings(transform_df[column])
            ]
        )
    return np.array(encoded).T


def impute_mean(df: pd.DataFrame, decimals: int = 15) -> pd.DataFrame:
    return df.fillna(df.mean().fillna(0).round(decimals))


def standardize(
    fit_df: pd.DataFrame, transform_df: pd.DataFrame, columns
) -> pd.DataFrame:
    fit_df = fit_df[list(columns)]
    mean = fit_df.mean().fillna(0)
    std = fit_df.fillna(mean).std(ddof=0).where(fit_df.nunique() > 1, 1)
    return ((transform_df[list(columns)] - mean) / std).fillna(0)


def auc(labels, scores):
    labels = np.asarray(labels, int)
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    if not (n_positive and n_negative):
        return None
    rank_sum = pd.Series(np.asarray(scores)).rank()[labels == 1].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)


def rank_correlation(x, y) -> float:
    return (
        pd.DataFrame({"a": np.asarray(x), "b": np.asarray(y)})
        .corr("spearman")
        .iloc[0, 1]
    )


def matrices_to_pair_rows(*matrices: pd.DataFrame) -> list[tuple]:
    lookups = [matrix.to_dict() for matrix in matrices]
    return [
        (a, b, *(lookup[a][b] for lookup in lookups))
        for a, b in combinations(sorted(matrices[0]), 2)
    ]


def count_cooccurrences(indicators: pd.DataFrame) -> pd.DataFrame:
    return (indicators.astype(float).T @ indicators.astype(float)).astype(int)


def assert_stratified(df: pd.DataFrame) -> None:
    """Assert that test, then val, each take 10% of the remaining rows (rounded up), stratified by largest remainder."""
    remaining_df = df.assign(label=to_category_strings(df[TARGET]))
    for split in ("test", "val"):
        expected_size = -(-len(remaining_df) // 10)
        split_df = remaining_df[remaining_df["split"] == split]
        assert len(split_df) == expected_size
        rounded_up, rounded_down = [1], [0]
        for label, class_count in remaining_df["label"].value_counts().items():
            base_count, remainder = divmod(
                Fraction(class_count * expected_size, len(remaining_df)), 1
            )
            extra = (split_df["label"] == label).sum() - base_count
            assert extra in (0, 1)
            (rounded_up if extra else rounded_down).append(remainder)
        assert min(rounded_up) >= max(rounded_down)
        remaining_df = remaining_df[remaining_df["split"] != split]
    assert set(remaining_df["split"]) <= {"train"}


def assert_split_by_hospital(result: pd.DataFrame, stays: pd.DataFrame) -> None:
    sizes = stays[HOSPITAL].value_counts()
    eligible_df = stays.loc[
        stays[HOSPITAL].isin(sizes.index[sizes > 10]), [KEY, HOSPITAL, TARGET]
    ]
    assert sorted(result[KEY]) == sorted(eligible_df[KEY])
    for _, hospital_df in eligible_df.merge(result[[KEY, "split"]]).groupby(HOSPITAL):
        assert_stratified(hospital_df)


def compute_knn_votes(
    points: np.ndarray,
    labels: np.ndarray,
    queries: np.ndarray,
    self_indices=None,
    k: int = 5,
) -> list:
    """Return the inverse-distance-weighted k-NN vote for each query point.

    ``points`` must be sorted by ID. ``self_indices`` holds each query's index in ``points`` (-1 if absent), so that
    a point is excluded from its own neighbours.
    """
    votes = []
    for query, self_index in zip(
        queries, np.full(len(queries), -1) if self_indices is None else self_indices
    ):
        dx = points[:, 0] - query[0]
        dy = points[:, 1] - query[1]
        sq_distances = dx * dx + dy * dy
        kth = min(k, len(points) - 1)
        neighbours = np.flatnonzero(
            sq_distances <= np.partition(sq_distances, kth)[kth]
        )
        neighbours = neighbours[neighbours != self_index]
        neighbours = neighbours[np.argsort(sq_distances[neighbours], kind="stable")[:k]]
        weights = (
            sq_distances[neighbours] == 0
            if 0 in sq_distances[neighbours]
            else sq_distances[neighbours] ** -0.5
        )
        votes.append(
            float(weights @ labels[neighbours] / weights.sum())
            if len(neighbours)
            else None
        )
    return votes


def compute_pca_scores(df: pd.DataFrame, n_components: int) -> np.ndarray:
    centred = (df - df.mean()).fillna(0).to_numpy()
    components = np.linalg.svd(centred, full_matrices=False).Vh[:n_components]
    return np.column_stack(
        [centred @ pc * np.sign(pc[np.abs(pc).argmax()]) for pc in components]
    )


def nearest_centroid_agreement(points: np.ndarray, clusters: np.ndarray) -> float:
    centroids = pd.DataFrame(points).groupby(clusters).mean().to_numpy()
    return (
        np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1) == clusters
    ).mean()


def estimate_kernel_density(
    values: np.ndarray, n_points: int = 500
) -> tuple[float, np.ndarray]:
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    distinct, counts = np.unique(values, return_counts=True)
    offsets = (
        np.linspace(values.min(), values.max(), n_points) - distinct[:, None]
    ) / bandwidth
    return bandwidth, counts @ np.exp(-(offsets**2) / 2) / (
        len(values) * bandwidth * math.sqrt(2 * math.pi)
    )


def _binomial_quantiles(n: int, rate: float, levels) -> np.ndarray:
    if rate in (0, 1):
        return np.full(len(levels), rate)
    counts = np.arange(n + 1)
    log_coefficients = np.concatenate(
        [[0], np.cumsum(np.log((n - counts[:-1]) / counts[1:]))]
    )
    pmf = np.exp(
        log_coefficients + counts * math.log(rate) + (n - counts) * math.log(1 - rate)
    )
    return np.searchsorted(np.cumsum(pmf), levels) / n


def assert_bootstrap_interval(
    n: int, n_positive: int, rate: float, low: float, high: float
) -> None:
    """Assert that the bounds are near the 2.5% and 97.5% bootstrap quantiles, with an extra tolerance of 1/n."""
    assert 0 <= low <= rate == n_positive / n <= high <= 1
    outer_low, inner_low, inner_high, outer_high = _binomial_quantiles(
        n, rate, [0.005, 0.06, 0.94, 0.995]
    )
    assert outer_low - 1 / n <= low <= inner_low + 1 / n
    assert inner_high - 1 / n <= high <= outer_high + 1 / n
