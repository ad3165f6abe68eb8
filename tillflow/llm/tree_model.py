"""A tree-structured conditional random field (CRF) with exact inference by sum-product message passing.

Each node takes one of a few states. The score of a labelling is the sum of a linear function of each
node's features and a pairwise potential for the states on each parent-child edge.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillflow.llm.arrays import find_equal_runs


@dataclass(frozen=True)
class Forest:
    """A batch of trees stored as flat node arrays in depth-first order. The parent of a root is ignored."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, with siblings adjacent."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, find_equal_runs(self.depths[order])[0][1:])


@dataclass(frozen=True)
class TreeModel:
    """CRF parameters in log space: `weights[feature, state]` and `potentials[parent_state, child_state]`."""

    weights: np.ndarray
    potentials: np.ndarray

    def infer(self, forest: Forest) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the node marginals, the expected edge counts per state pair and the log partition function."""
        roots, *lower_levels = forest.levels
        edge_factors = np.exp(self.potentials)
        log_beliefs = forest.features @ self.weights
        evidence = np.empty_like(log_beliefs)
        log_partition = 0.0

        # Upward pass: each node sends its parent the likelihood of its subtree under each parent state.
        for nodes in reversed(forest.levels):
            max_log_beliefs = log_beliefs[nodes].max(axis=1, keepdims=True)
            evidence[nodes] = np.exp(log_beliefs[nodes] - max_log_beliefs)
            log_partition += max_log_beliefs.sum()
            if nodes is not roots:
                starts, _ = find_equal_runs(forest.parents[nodes])
                messages = np.log(evidence[nodes] @ edge_factors.T)
                log_beliefs[forest.parents[nodes[starts]]] += np.add.reduceat(
                    messages, starts
                )

        # Downward pass: each child receives its parent's marginals with its own upward message divided out.
        totals = evidence[roots].sum(axis=1, keepdims=True)
        marginals = np.empty_like(log_beliefs)
        edge_counts = np.zeros_like(edge_factors)
        marginals[roots] = evidence[roots] / totals
        for nodes in lower_levels:
            outside = marginals[forest.parents[nodes]] / (
                evidence[nodes] @ edge_factors.T
            )
            marginals[nodes] = outside @ edge_factors * evidence[nodes]
            edge_counts += outside.T @ evidence[nodes] * edge_factors
        return marginals, edge_counts, log_partition + np.log(totals).sum()


def fit(
    forest: Forest,
    labels: np.ndarray,
    n_states: int,
    penalty: float = 0.3,
    max_iter: int = 90,
) -> TreeModel:
    """Fit the model by maximum likelihood with L2 regularisation on all parameters."""
    one_hot = np.eye(n_states)[labels]
    children = np.flatnonzero(forest.depths > 0)
    statistics = np.vstack(
        [
            forest.features.T @ one_hot,
            one_hot[forest.parents[children]].T @ one_hot[children],
        ]
    )

    # The features are highly correlated, so optimise in a whitened basis.
    inputs = np.hstack(
        [forest.features, one_hot[forest.parents] * (forest.depths > 0)[:, None]]
    )
    basis = np.linalg.cholesky(
        np.linalg.inv(inputs.T @ inputs / 100 + penalty * np.eye(len(statistics)))
    )

    def build_model(params: np.ndarray) -> TreeModel:
        return TreeModel(params[:-n_states], params[-n_states:])

    def loss_and_gradient(x: np.ndarray) -> tuple[float, np.ndarray]:
        params = basis @ x
        marginals, edge_counts, log_partition = build_model(params).infer(forest)
        loss = (
            log_partition
            - np.vdot(params, statistics)
            + penalty / 2 * np.vdot(params, params)
        )
        return loss, basis.T @ (
            np.vstack([forest.features.T @ marginals, edge_counts])
            - statistics
            + penalty * params
        )

    return build_model(
        basis @ _minimise(loss_and_gradient, np.zeros_like(statistics), max_iter)
    )


def _minimise(objective: Callable, x: np.ndarray, max_iter: int) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    loss, gradient = objective(x)
    scale = 1 / max(np.abs(gradient).max(), 1)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-3:
            break
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(np.vdot(delta_x, step) / np.vdot(delta_x, delta_grad))
            step = step - alphas[-1] * delta_grad
        step = step * scale
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step = (
                step
                + (alpha - np.vdot(delta_grad, step) / np.vdot(delta_x, delta_grad))
                * delta_x
            )
        while not (trial := objective(x + step))[0] <= loss + 1e-4 * np.vdot(
            gradient, step
        ):
            step = step / 2
        delta_grad = trial[1] - gradient
        if np.vdot(step, delta_grad) <= 0:
            break
        history.append((step, delta_grad))
        x, (loss, gradient), scale = (
            x + step,
            trial,
            np.vdot(step, delta_grad) / np.vdot(delta_grad, delta_grad),
        )
    return x
