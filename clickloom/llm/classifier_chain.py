"""A chain of sparse linear classifiers (Read, Pfahringer, Holmes and Frank, 2011).

Each classifier predicts one category from the text features and the probabilities of the preceding
classifiers. Training uses out-of-fold probabilities because in-sample predictions are overconfident,
which would make later classifiers rely on them too heavily for unseen texts.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MAX_TERMS = 4096
_MIN_LLR_STATISTIC = 8.0
_GRADIENT_STEPS = 300
_L2_PENALTY = 0.02
_L1_PENALTY = 4.0


class Features(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``count`` rows, one per text."""

    count: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def only(self, terms: np.ndarray) -> "Features":
        term_mask = np.zeros(
            max(self.terms.max(initial=0), terms.max(initial=0)) + 1, bool
        )
        term_mask[terms] = True
        entry_mask = term_mask[self.terms]
        return Features(
            self.count,
            self.rows[entry_mask],
            self.terms[entry_mask],
            self.values[entry_mask],
        )

    def holders(self, row_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted terms in the selected rows and their document frequencies within those rows."""
        return np.unique(self.terms[row_mask[self.rows]], return_counts=True)


@dataclass(frozen=True)
class LogisticClassifier:
    """A logistic model with ``weights`` for its sorted ``terms`` and one weight per preceding category."""

    terms: np.ndarray
    weights: np.ndarray
    earlier_weights: np.ndarray
    bias: float

    def predict(self, features: Features, previous_probs: np.ndarray) -> np.ndarray:
        n_samples, rows, terms, values = features.only(self.terms)
        term_scores = np.bincount(
            rows, values * self.weights[np.searchsorted(self.terms, terms)], n_samples
        )
        return _sigmoid(term_scores + previous_probs @ self.earlier_weights + self.bias)


@dataclass(frozen=True)
class ClassifierChain:
    links: dict[str, LogisticClassifier]

    def predict(self, features: Features) -> np.ndarray:
        """Return probabilities with one row per text and one column per category, in chain order."""
        features = features.only(
            np.concatenate([classifier.terms for classifier in self.links.values()])
        )
        probabilities = np.zeros((features.count, len(self.links)))
        for i, classifier in enumerate(self.links.values()):
            probabilities[:, i] = classifier.predict(features, probabilities[:, :i])
        return probabilities


def fit_chain(
    features: Features, labels: dict[str, np.ndarray], folds: np.ndarray
) -> tuple[ClassifierChain, np.ndarray]:
    """Fit one classifier per category, in order, and return the chain and its out-of-fold probabilities.

    Labels are 1, 0 or NaN for unlabeled. ``folds`` holds the fold index of each example.
    """
    classifiers = {}
    oof_probs = np.zeros((features.count, len(labels)))
    for i, (category, category_labels) in enumerate(labels.items()):
        previous_probs = oof_probs[:, :i]
        terms, pos_counts = features.holders(category_labels == 1)
        candidate_features = features.only(terms[pos_counts > 1])
        for fold in np.unique(folds):
            classifier = _fit_classifier(
                candidate_features,
                previous_probs,
                np.where(folds == fold, np.nan, category_labels),
            )
            oof_probs[folds == fold, i] = classifier.predict(
                candidate_features, previous_probs
            )[folds == fold]
        classifiers[category] = _fit_classifier(
            candidate_features, previous_probs, category_labels
        )
    return ClassifierChain(classifiers), oof_probs


def _fit_classifier(
    features: Features, previous_probs: np.ndarray, labels: np.ndarray
) -> LogisticClassifier:
    """Fit a logistic regression using accelerated proximal gradient descent.

    Weights are constrained to be non-negative, so harmless words cannot outweigh abusive ones. Each
    term's L1 penalty is inversely proportional to its log-likelihood ratio (LLR) statistic.
    """
    is_labeled = ~np.isnan(labels)
    is_positive = labels == 1
    if not is_positive.any():
        return LogisticClassifier(
            np.zeros(0, np.int64),
            np.zeros(0),
            np.zeros(previous_probs.shape[1]),
            -np.inf,
        )
    terms, llr = _select_terms(features, is_labeled, is_positive)
    n_samples, rows, columns, values = features.only(terms)

    # Append the preceding classifiers' probabilities and an intercept as extra feature columns.
    dense = np.column_stack((previous_probs, np.ones(n_samples)))
    dense_rows, dense_columns = np.indices(dense.shape).reshape(2, -1)
    rows, values = np.concatenate((rows, dense_rows)), np.concatenate(
        (values, dense.ravel())
    )
    columns = np.concatenate(
        (np.searchsorted(terms, columns), len(terms) + dense_columns)
    )
    rows, columns, values = (
        array[is_labeled[rows]] for array in (rows, columns, values)
    )
    n_features = len(terms) + dense.shape[1]

    l1_penalties = np.append(
        _L1_PENALTY * _MIN_LLR_STATISTIC / llr, np.zeros(dense.shape[1])
    )
    lower_bounds = np.append(np.zeros(n_features - 1), -np.inf)
    step_sizes = 1 / (
        np.bincount(columns, values * np.bincount(rows, values)[rows], n_features) / 4
        + _L2_PENALTY
    )
    weights = lookahead = np.zeros(n_features)
    for iteration in range(_GRADIENT_STEPS):
        error = (
            _sigmoid(np.bincount(rows, values * lookahead[columns], n_samples))
            - is_positive
        )
        gradient = (
            np.bincount(columns, values * error[rows], n_features)
            + _L2_PENALTY * lookahead
            + l1_penalties
        )
        weights, previous_weights = (
            np.maximum(lookahead - step_sizes * gradient, lower_bounds),
            weights,
        )
        lookahead = weights + iteration / (iteration + 3) * (weights - previous_weights)
    nonzero = np.flatnonzero(weights[: len(terms)])
    return LogisticClassifier(
        terms[nonzero], weights[nonzero], weights[len(terms) : -1], float(weights[-1])
    )


def _select_terms(
    features: Features, is_labeled: np.ndarray, is_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms most over-represented in positive examples, with their LLR statistics."""
    (terms, pos_counts), (all_terms, all_counts) = features.holders(
        is_positive
    ), features.holders(is_labeled)
    terms = terms[pos_counts > 1]
    pos_counts = pos_counts[pos_counts > 1]
    totals = all_counts[np.searchsorted(all_terms, terms)]
    prior = (is_positive.sum() + 0.5) / (is_labeled.sum() + 1)
    neg_counts = totals - pos_counts
    llr = 2 * (
        pos_counts * np.log(pos_counts / (totals * prior))
        + neg_counts * np.log(np.maximum(neg_counts, 1) / (totals * (1 - prior)))
    )
    llr[pos_counts < totals * prior] = 0
    top_indices = np.sort(np.argsort(-llr, kind="stable")[:_MAX_TERMS])
    top_indices = top_indices[llr[top_indices] >= _MIN_LLR_STATISTIC]
    return terms[top_indices], llr[top_indices]


def _sigmoid(score: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(score / 2)) / 2
