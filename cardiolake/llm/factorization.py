"""A second-order factorization machine on binary features, trained on Spark by iterative parameter mixing.

The logit is the sum of a bias, the weights of the active features, and the pairwise inner products of their factors.
In each mixing round, shards train in parallel from the same parameters and their results are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolake.llm import arrays
from cardiolake.llm.tasks import ship_library_to_workers
from cardiolake.sources.scratch import checkpoint

_FEATURES_PER_CHUNK = 4_096
_CHUNK_SCHEMA = "shard long, start long, rows binary, parameters binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``sparsity`` is the L1 penalty on weights, ``shrinkage`` the L2 penalty on factors."""

    rank: int = 8
    mixes: int = 3
    steps: int = 120
    batch_rows: int = 512
    shard_rows: int = 5_000
    rate: float = 0.3
    sparsity: float = 0.03
    shrinkage: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class SparseRows:
    """A binary CSR matrix. Row ``i`` has ones at the distinct indices ``features[bounds[i]:bounds[i + 1]]``."""

    features: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, matrix: "SparseRows | np.ndarray") -> "SparseRows":
        """Convert a matrix to sparse form, returning it unchanged if it is already sparse."""
        if isinstance(matrix, cls):
            return matrix
        return cls(
            np.nonzero(matrix)[1],
            arrays.sizes_to_bounds(np.count_nonzero(matrix, axis=1)),
        )

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Select the rows at the given indices."""
        sizes = np.diff(self.bounds)[indices]
        bounds = arrays.sizes_to_bounds(sizes)
        return SparseRows(
            self.features[
                np.repeat(self.bounds[indices], sizes) + arrays.places(bounds)
            ],
            bounds,
        )

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-feature ``values`` over each row's active features."""
        return arrays.reduce_groups(np.add, values[self.features], self.bounds)

    def feature_sums(self, values: np.ndarray, n_features: int) -> np.ndarray:
        """Sum the per-row ``values`` over the rows in which each feature is active."""
        sums = np.zeros(n_features, values.dtype)
        np.add.at(sums, self.features, np.repeat(values, np.diff(self.bounds)))
        return sums


@dataclass(frozen=True)
class Machine:
    """A factorization machine model.

    Each row of ``parameters`` holds a feature's weight followed by its factors. The last row holds only the bias.
    """

    parameters: np.ndarray

    def probabilities(self, matrix: SparseRows | np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a binary feature matrix."""
        return self._forward(SparseRows.of(matrix))[0]

    def gradient(
        self, matrix: SparseRows | np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean logistic loss."""
        matrix = SparseRows.of(matrix)
        size = len(self.parameters)
        probabilities, factor_sums, scale = self._forward(matrix)
        errors = ((probabilities - labels) / len(labels)).astype(self.parameters.dtype)
        scaled_errors = (errors * scale).astype(errors.dtype)
        gradient = np.empty_like(self.parameters)
        error_sums = matrix.feature_sums(scaled_errors, size)
        gradient[:, 0] = matrix.feature_sums(errors, size)
        for factor, sums in enumerate(factor_sums, 1):
            gradient[:, factor] = (
                matrix.feature_sums(scaled_errors * sums, size)
                - self.parameters[:, factor] * error_sums
            )
        gradient[-1, 0] = errors.sum()
        return gradient

    def shifted(self, log_odds: float) -> "Machine":
        """Return a copy of the model with ``log_odds`` added to its bias."""
        parameters = self.parameters.copy()
        parameters[-1, 0] += log_odds
        return Machine(parameters)

    def narrowed(self, matrix: SparseRows) -> tuple[np.ndarray, SparseRows]:
        """Return the ``parameters`` row indices used by the matrix (bias last), and the matrix reindexed to match."""
        encoded = pa.array(matrix.features).dictionary_encode()
        indices = np.append(
            encoded.dictionary.to_numpy().astype(np.int64), len(self.parameters) - 1
        )
        return indices, SparseRows(
            encoded.indices.to_numpy().astype(np.int64), matrix.bounds
        )

    def _forward(
        self, matrix: SparseRows
    ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Run the forward pass, returning probabilities, factor sums and each row's interaction scale.

        Pairwise interactions are summed in linear time and scaled so that feature count alone does not dominate.
        """
        weights = self.parameters[:-1, 0]
        factors = self.parameters[:-1, 1:]
        factor_sums = [matrix.row_sums(factor) for factor in factors.T]
        squared_norms = matrix.row_sums(np.einsum("ij,ij->i", factors, factors))
        scale = 1 / np.sqrt(np.maximum(np.diff(matrix.bounds), 1))
        interactions = (sum(sums**2 for sums in factor_sums) - squared_norms) / 2
        logits = (
            self.parameters[-1, 0] + matrix.row_sums(weights) + scale * interactions
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums, scale


def fit_factorization_machine(
    examples: DataFrame, n_rows: int, n_features: int, config: TrainingConfig
) -> Machine:
    """Fit on ``n_rows`` rows of ``doc_id``, ``label`` (0 or 1) and ``present`` (distinct features as packed int32).

    Sharding is determined by the ids and the row count, so the model does not depend on the cluster. The input is
    read, shuffled and checkpointed once, with one partition per shard, regardless of the number of mixing rounds.
    """
    ship_library_to_workers()
    shape = (n_features + 1, 1 + config.rank)
    n_shards = ceil(n_rows / config.shard_rows)
    with_shard_id = examples.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "present"), F.lit(n_shards))
    )
    sharded = checkpoint(
        with_shard_id.repartitionById(n_shards, F.col("shard").cast("int"))
    )
    parameters = _init_parameters(shape, config.seed)
    for round_idx in range(config.mixes):
        # A broadcast leaves a file on every executor, so first-round tasks initialize from the seed instead.
        parameters_bc = (
            examples.sparkSession.sparkContext.broadcast(parameters)
            if round_idx
            else None
        )
        parameters = _average_parameters(
            sharded.mapInArrow(
                _make_shard_trainer(parameters_bc, shape, config, round_idx),
                _CHUNK_SCHEMA,
            ),
            shape,
        )
        if parameters_bc:
            parameters_bc.destroy()
    return Machine(parameters)


def _init_parameters(shape: tuple[int, int], seed: int) -> np.ndarray:
    """Initialize the weights and bias to zero and the factors to small random values."""
    parameters = np.zeros(shape, np.float32)
    parameters[:-1, 1:] = np.random.default_rng(seed).normal(
        0, 0.05, parameters[:-1, 1:].shape
    )
    return parameters


def _average_parameters(chunks: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Average the parameters across shards.

    A shard contributes 0 for features it does not contain, since regularization would drive them to 0.
    """
    total = np.zeros(shape, np.float32)
    shard_ids = set()
    for shard_id, _, indices, values in sorted(chunks.collect()):
        total[np.frombuffer(indices, np.int32)] += np.frombuffer(
            values, np.float32
        ).reshape(-1, shape[1])
        shard_ids.add(shard_id)
    return total / len(shard_ids)


def _make_shard_trainer(
    parameters_bc: Broadcast | None,
    shape: tuple[int, int],
    config: TrainingConfig,
    round_idx: int,
):
    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        shard = pa.Table.from_batches(batches).sort_by(
            [("doc_id", "ascending"), ("present", "ascending")]
        )
        parameters = (
            parameters_bc.value
            if parameters_bc
            else _init_parameters(shape, config.seed)
        )
        data, bounds = arrays.from_binary(shard["present"].combine_chunks())
        indices, matrix = Machine(parameters).narrowed(
            SparseRows(np.frombuffer(data, np.int32), bounds // 4)
        )
        updated = run_proximal_adam(
            parameters[indices], matrix, shard["label"].to_numpy(), config, round_idx
        )
        # Emit chunks, because a single multi-megabyte value would be copied in full several times during collect.
        for start in range(0, len(indices), _FEATURES_PER_CHUNK):
            chunk = {
                name: [
                    values[start : start + _FEATURES_PER_CHUNK].astype(dtype).tobytes()
                ]
                for name, values, dtype in (
                    ("rows", indices, np.int32),
                    ("parameters", updated, np.float32),
                )
            }
            yield pa.record_batch(
                {"shard": [shard["shard"][0]], "start": [start], **chunk}
            )

    return train_shard


def run_proximal_adam(
    initial_params: np.ndarray,
    matrix: SparseRows,
    labels: np.ndarray,
    config: TrainingConfig,
    round_idx: int,
) -> np.ndarray:
    """Run Adam with proximal regularization on one shard and return the updated parameters.

    The learning rate decays linearly to 0 across all rounds. Factors of rarer features get a stronger L2 penalty;
    otherwise pairs of rare features would overfit individual rows.
    """
    rng = np.random.default_rng([config.seed, round_idx])
    parameters = initial_params.copy(order="F")
    first_moments = np.zeros_like(parameters)
    second_moments = np.zeros_like(parameters)
    l1_penalty = config.sparsity * len(labels) ** -0.5
    counts = matrix.feature_sums(
        np.ones(len(labels), initial_params.dtype), len(initial_params)
    )
    l2_penalty = config.shrinkage * np.maximum(counts, 1) ** -0.5
    for step in range(1, config.steps + 1):
        batch_indices = rng.permutation(len(labels))[: config.batch_rows]
        gradient = Machine(parameters).gradient(
            matrix.take(batch_indices), labels[batch_indices]
        )
        lr = config.rate * (1 - (round_idx + (step - 1) / config.steps) / config.mixes)
        # Update one column at a time for CPU cache locality.
        for column, (values, grad, m, v) in enumerate(
            zip(parameters.T, gradient.T, first_moments.T, second_moments.T)
        ):
            m += 0.1 * (grad - m)
            v += 0.05 * (grad**2 - v)
            step_sizes = (
                lr
                / (config.rank if column else 1)
                / (np.sqrt(v / (1 - 0.95**step)) + (l1_penalty + 1e-8))
            )
            values -= step_sizes * m
            if column:
                values /= 1 + step_sizes * l2_penalty
            else:
                threshold = step_sizes[:-1] * l1_penalty
                values[:-1] -= np.clip(values[:-1], -threshold, threshold)
    return parameters
