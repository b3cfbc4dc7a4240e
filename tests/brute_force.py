"""Brute-force, single-process reference implementations."""

import numpy as np
import pandas as pd

from riskloom.schemas import COMPONENTS


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    has_label = labels.isin([0, 1])
    ranks = scores[has_label].rank()
    is_fraud = labels[has_label] == 1
    n_fraud = is_fraud.sum()
    n_legit = (~is_fraud).sum()
    return (ranks[is_fraud].sum() - n_fraud * (n_fraud + 1) / 2) / (n_fraud * n_legit)


def build_feature_matrix(df: pd.DataFrame, train_df: pd.DataFrame) -> np.ndarray:
    areas = sorted(train_df.geo_area.dropna().unique())

    def encode_features(raw_df: pd.DataFrame) -> pd.DataFrame:
        columns = [raw_df[name] for name in [*COMPONENTS, "amount"]]
        columns += [raw_df.transaction_type.map({"B2C": 0, "B2B": 1}), raw_df.time_days]
        columns += [
            raw_df.customer_type.map({"EXPAT": 0, "LOCAL": 1}),
            raw_df.age,
            raw_df.is_3ds,
            raw_df.is_tokenized,
        ]
        columns += [raw_df.geo_area == area for area in areas]
        return (
            pd.concat(columns, axis=1, ignore_index=True)
            .astype(float)
            .replace([np.inf, -np.inf], np.nan)
        )

    train_features = encode_features(train_df)
    scale = train_features.std(ddof=0).where(
        train_features.min() < train_features.max(), 1
    )
    return (
        ((encode_features(df) - train_features.mean().fillna(0)) / scale)
        .fillna(0)
        .to_numpy()
    )


def find_nearest_neighbours(
    vectors: np.ndarray, train_vectors: np.ndarray, k: int, skip_own: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each vector's `k` nearest `train_vectors`, breaking ties by lowest index."""
    indices = []
    distances = []
    train_vectors = np.ascontiguousarray(train_vectors)
    for query_index, vector in enumerate(vectors):
        offsets = train_vectors - vector
        distance = np.sqrt(np.einsum("ij,ij->i", offsets, offsets))
        if skip_own:
            distance[query_index] = np.inf
        candidates = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
        indices.append(candidates[distance[candidates].argsort(kind="stable")[:k]])
        distances.append(distance[indices[-1]])
    return np.array(indices), np.array(distances)


def outlier_factors(
    vectors: np.ndarray, train_mask: np.ndarray, k: int = 20
) -> tuple[np.ndarray, float]:
    """Return each vector's local outlier factor (LOF) and the outlier threshold. Vectors must be sorted by id."""
    train_vectors = vectors[train_mask]
    k = min(k, len(train_vectors) - 1)
    train_neighbours, train_distances = find_nearest_neighbours(
        train_vectors, train_vectors, k, skip_own=True
    )

    def compute_density(neighbours: np.ndarray, distances: np.ndarray) -> np.ndarray:
        return 1 / (
            np.maximum(train_distances[neighbours, -1], distances).mean(axis=1) + 1e-10
        )

    def compute_lof(neighbours: np.ndarray, distances: np.ndarray) -> np.ndarray:
        return compute_density(train_neighbours, train_distances)[neighbours].mean(
            axis=1
        ) / compute_density(neighbours, distances)

    return compute_lof(
        *find_nearest_neighbours(vectors, train_vectors, k)
    ), np.percentile(compute_lof(train_neighbours, train_distances), 99.9)
