"""A generative label model that combines noisy labelling functions into label probabilities.

The true label is latent. Each labelling function (voter) fires with a probability conditioned on
the label and on at most one other voter, its *parent*, so correlated voters are not double-counted.
Rates and parents are estimated jointly by expectation maximisation (EM); the parents form the
Chow-Liu forest of conditional mutual information (Friedman, Geiger and Goldszmidt, 1997).
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from formcast.llm.boosting import sigmoid
from formcast.llm.convergence import check_converged

NO_PARENT = -1

_PSEUDO_COUNT = 0.25
_TOLERANCE = 1e-5

# Largest vote matrix (combinations x voters) to fit on the driver. The result is the same.
_LOCAL_VOTES = 2_000_000


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents == NO_PARENT, 0, votes[:, parents])


class LabelModel(NamedTuple):
    """Fitted parameters of the label model.

    ``rates[label, voter, parent_vote]`` is the probability that a voter fires. ``prior`` is the
    prior probability of label 1, and ``precisions`` holds each voter's estimated precision.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    precisions: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of binary ``votes``."""
        rates = self.rates[
            :, np.arange(len(self.parents)), _parent_votes(votes, self.parents)
        ]
        log_lik_0, log_lik_1 = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return sigmoid(np.log(self.prior / (1 - self.prior)) + log_lik_1 - log_lik_0)


def _pairwise_joint_counts(cooccurrences: np.ndarray) -> np.ndarray:
    """Return the 2x2 contingency table of votes for each label and pair of voters."""
    both = cooccurrences[:, :-1, :-1]
    total = cooccurrences[:, -1:, -1:]
    only_a = cooccurrences[:, :-1, -1:] - both
    only_b = cooccurrences[:, -1:, :-1] - both
    return np.moveaxis(
        [[total - only_a - only_b - both, only_b], [only_a, both]], 2, 0
    ).clip(1e-12)


def _dependency_gains(joint: np.ndarray) -> np.ndarray:
    """Return the log-likelihood gain from adding a dependency between each pair of voters."""
    marginal_product = joint.sum(axis=1, keepdims=True) * joint.sum(
        axis=2, keepdims=True
    )
    total = joint.sum(axis=(1, 2), keepdims=True)
    return (joint * np.log(joint * total / marginal_product)).sum(axis=(0, 1, 2))


def _maximum_spanning_forest(gains: np.ndarray, min_gain: float) -> np.ndarray:
    """Return each node's parent in a maximum spanning forest of the edges above ``min_gain``."""
    parents = np.full(len(gains), NO_PARENT)
    best_gains = np.full(len(gains), min_gain)
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gains, -np.inf).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents


def _estimate_parameters(stats: np.ndarray) -> LabelModel:
    joint = _pairwise_joint_counts(stats)
    label_counts = stats[:, -1, -1]
    vote_counts = stats[:, -1, :-1]
    # An edge adds two rate parameters, so its gain must exceed their BIC penalty.
    parents = _maximum_spanning_forest(
        _dependency_gains(joint), np.log(label_counts.sum() + 2)
    )
    conditional = joint[:, :, :, parents, np.arange(len(parents))]
    # Treat a voter without a parent as if its parent never fires.
    marginal = np.stack(
        [conditional.sum(axis=1), np.zeros_like(conditional[:, 1])], axis=1
    )
    conditional = np.where(parents == NO_PARENT, marginal, conditional)
    rates = (conditional[:, :, 1] + _PSEUDO_COUNT) / (
        conditional.sum(axis=2) + 2 * _PSEUDO_COUNT
    )
    return LabelModel(
        (label_counts[1] + _PSEUDO_COUNT) / (label_counts.sum() + 2 * _PSEUDO_COUNT),
        parents,
        rates.swapaxes(1, 2),
        (vote_counts[1] + _PSEUDO_COUNT)
        / (vote_counts.sum(axis=0) + 2 * _PSEUDO_COUNT),
    )


def _expected_cooccurrences(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, model: LabelModel | None
) -> np.ndarray:
    """Return the expected co-occurrence counts for each label and pair of voters.

    An extra voter that always fires is appended to provide the marginal and total counts.
    """
    predictions = (
        1 - 0.25 ** votes.sum(axis=1) if model is None else model.posteriors(votes)
    )
    probs = np.where(np.isnan(labels), predictions, labels)
    padded = np.column_stack([votes, np.ones(len(votes))])
    return np.array(
        [padded.T * (counts * prob) @ padded for prob in (1 - probs, probs)]
    )


def _run_em(
    e_step: Callable[[LabelModel | None], np.ndarray], max_steps: int
) -> LabelModel:
    stats = e_step(None)
    for _ in range(max_steps):
        model = _estimate_parameters(stats)
        previous, stats = stats, e_step(model)
        if (
            delta := (np.abs(stats - previous) / (previous.sum(axis=0) + 1)).max()
        ) <= _TOLERANCE:
            break
    check_converged("The change of the label model", delta, _TOLERANCE)
    return model


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, max_steps: int = 200
) -> LabelModel:
    """Fit a label model to the rows of ``votes``, weighted by their ``counts``.

    ``labels`` is NaN for unlabelled rows and may be all NaN. EM is initialised by assuming label 0
    for rows on which no voter fires.
    """
    return _run_em(partial(_expected_cooccurrences, votes, counts, labels), max_steps)


def vote_matrix(voter_indices: pa.Array, n_voters: int) -> np.ndarray:
    """Convert per-row lists of the voters that fired into a binary matrix."""
    votes = np.zeros((len(voter_indices), n_voters), np.intp)
    rows = np.repeat(
        np.arange(len(voter_indices)), pc.list_value_length(voter_indices).to_numpy()
    )
    votes[rows, pc.list_flatten(voter_indices).to_numpy()] = 1
    return votes


def _unpack_vote_counts(
    batch: pa.RecordBatch | pa.Table, n_voters: int
) -> tuple[np.ndarray, ...]:
    counts, labels = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("n", "label")
    )
    return vote_matrix(batch["votes"], n_voters), counts, labels


def fit_on_vote_counts(
    vote_counts: DataFrame, n_voters: int, max_steps: int = 200
) -> LabelModel:
    """Run :func:`fit_label_model` on a materialised table of ``votes``, count ``n`` and ``label``.

    With many voters, nearly every document has a unique vote combination. In that case each EM step
    scans the table and collects only the pairwise sums to the driver.
    """
    if vote_counts.count() * n_voters <= _LOCAL_VOTES:
        table = vote_counts.coalesce(1).sortWithinPartitions("votes", "label").toArrow()
        return fit_label_model(*_unpack_vote_counts(table, n_voters), max_steps)

    def e_step(model: LabelModel | None) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = sum(
                (
                    _expected_cooccurrences(
                        *_unpack_vote_counts(batch, n_voters), model
                    )
                    for batch in batches
                ),
                0.0,
            )
            yield pa.record_batch(
                {"place": np.arange(np.size(sums)), "mass": np.ravel(sums)}
            )

        partial_sums = vote_counts.mapInArrow(sum_partition, "place long, mass double")
        indices, totals = partial_sums.groupBy("place").sum("mass").toArrow().columns
        cooccurrences = np.zeros((2, n_voters + 1, n_voters + 1))
        cooccurrences.flat[indices.to_numpy()] = totals.to_numpy()
        return cooccurrences

    return _run_em(e_step, max_steps)
