"""Assign unit vectors to overlapping clusters, using a model whose size is independent of the vector count."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scourline.llm.words import concat_ranges

NO_BALL = -1
_CODEBOOK_SIZE = 256
_LLOYD_ITERATIONS = 8
_BALL_SAMPLE_SIZE = 2048
_MIN_BALL_SAMPLES = 3
_FLOAT_TOLERANCE = 1e-9
_TRIAL_PAIRS = 8192
_RESIDUAL_BATCH_SIZE = 8192


def to_unit_vectors(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert non-zero, finite vectors to L2-normalized float64 rows, zero-padded to ``dim`` dimensions."""
    lengths = pc.list_value_length(column).to_numpy()
    rows = np.zeros((len(lengths), dim))
    rows.ravel()[concat_ranges(np.arange(len(lengths)) * dim, lengths)] = (
        pc.list_flatten(column).to_numpy()
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass(frozen=True)
class CellQuantizer:
    """Residual quantizer that represents many cells with a few small ``codebooks``.

    Each cell centroid is the sum of one row from each codebook.

    A ball is a dense cluster of vectors with the same dimension, all within half the threshold angle of one of the
    ``ball_centres``. By the triangle inequality, any two vectors in a ball meet the similarity threshold.
    """

    codebooks: list[np.ndarray]
    ball_centres: np.ndarray
    ball_cosine: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_cells: int, threshold: float, crowd_share: float
    ) -> CellQuantizer:
        """Fit at least ``num_cells`` cells by residual k-means, and find balls with ``crowd_share`` of the sample."""
        ball_cosine = math.sqrt((1 + threshold) / 2) + _FLOAT_TOLERANCE
        centers = _find_balls(sample[:_BALL_SAMPLE_SIZE], ball_cosine, crowd_share)
        # Collapse each ball to its center, or it would attract many centroids and still fall into all of their cells.
        residuals = np.vstack(
            [sample[~(sample @ centers.T >= ball_cosine).any(axis=1)], centers]
        ).astype(np.float32)
        num_levels = max(math.ceil(math.log(num_cells, _CODEBOOK_SIZE)), 1)
        codebooks = []
        for _ in range(num_levels):
            codebook, labels = _k_means(
                residuals, math.ceil(num_cells ** (1 / num_levels))
            )
            codebooks.append(codebook)
            residuals = residuals - codebook[labels]
        return cls(codebooks, centers, ball_cosine)

    def nearest(self, points: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ids of each point's ``num_probes`` nearest cells, using beam search over the codebooks."""
        if len(points) > (step := max(_RESIDUAL_BATCH_SIZE // num_probes, 1)):
            return np.vstack(
                [
                    self.nearest(points[i : i + step], num_probes)
                    for i in range(0, len(points), step)
                ]
            )
        cells = np.zeros((len(points), 1), np.int64)
        residuals = points[:, None, :]
        rows = np.arange(len(points))[:, None]
        for codebook in self.codebooks:
            distances = (
                (residuals**2).sum(2, keepdims=True)
                - 2 * residuals @ codebook.T
                + (codebook**2).sum(1)
            )
            parents, codes = np.divmod(
                np.argsort(distances.reshape(len(points), -1))[:, :num_probes],
                len(codebook),
            )
            cells = cells[rows, parents] * len(codebook) + codes
            residuals = residuals[rows, parents] - codebook[codes]
        return cells

    def coverage(self, sample: np.ndarray, num_probes: int, cosine: float) -> float:
        """Estimate recall: the fraction of pairs at this cosine similarity that share a cell.

        Each pair is a sampled point and a copy rotated in a direction along which the sample varies. Each ball
        counts as a single point.
        """
        rng = np.random.default_rng(0)
        in_ball = (sample @ self.ball_centres.T >= self.ball_cosine).any(axis=1)
        points, a, b = rng.choice(
            np.vstack([sample[~in_ball], self.ball_centres]), (3, _TRIAL_PAIRS)
        )
        tangents = a - b + _FLOAT_TOLERANCE * rng.standard_normal(points.shape)
        tangents -= (tangents * points).sum(axis=1, keepdims=True) * points
        tangents /= np.maximum(
            np.linalg.norm(tangents, axis=1, keepdims=True), np.finfo(float).tiny
        )
        rotated = cosine * points + math.sqrt(1 - cosine**2) * tangents
        cells = np.sort(
            np.hstack(
                [self.nearest(points, num_probes), self.nearest(rotated, num_probes)]
            ),
            axis=1,
        )
        return float((cells[:, 1:] == cells[:, :-1]).any(axis=1).mean())

    def balls(self, points: np.ndarray, dims: np.ndarray) -> np.ndarray:
        """Return the ball id of each point, or ``NO_BALL`` if it is outside every ball."""
        inside = np.column_stack(
            [
                points @ self.ball_centres.T >= self.ball_cosine,
                np.zeros(len(points), bool),
            ]
        )
        return np.where(
            inside.any(axis=1),
            inside.argmax(axis=1) * (points.shape[1] + 1) + dims,
            NO_BALL,
        )


def _k_means(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    centroids = points[np.random.default_rng(0).permutation(len(points))[:k]]
    for _ in range(_LLOYD_ITERATIONS):
        labels = (2 * points @ centroids.T - (centroids**2).sum(axis=1)).argmax(axis=1)
        membership = (labels == np.arange(len(centroids))[:, None]).astype(np.float32)
        counts = membership.sum(axis=1, keepdims=True)
        centroids = np.where(
            counts > 0, membership @ points / np.maximum(counts, 1), centroids
        )
    return centroids, labels


def _find_balls(
    sample: np.ndarray, ball_cosine: float, crowd_share: float
) -> np.ndarray:
    is_neighbor = sample @ sample.T >= ball_cosine
    centers = [sample[:0]]
    while (
        in_ball := is_neighbor[is_neighbor.sum(axis=1).argmax()].copy()
    ).sum() >= max(crowd_share * len(sample), _MIN_BALL_SAMPLES):
        center = sample[in_ball].sum(axis=0)
        centers.append(center / np.linalg.norm(center))
        is_neighbor[:, in_ball] = False
    return np.vstack(centers)
