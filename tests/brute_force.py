"""NumPy reference implementations of the model calculations, used to verify the Spark results."""

import numpy as np
import pandas as pd

from fadeout.schema import FEATURES
from fadeout.sources.tables import table_path


def read_files(data_dir):
    return [
        pd.read_parquet(table_path(data_dir, name))
        for name in ("churn_train", "churn_test")
    ]


def inputs(train, users, features=FEATURES):
    """Return users with a gender seen in training and their min-max scaled features, gender index last."""
    gender_counts = train.gender.value_counts()
    genders = sorted(
        gender_counts.index, key=lambda gender: (-gender_counts[gender], gender)
    )
    valid_users = users[users.gender.isin(genders)]
    train_min = train[list(features)].min()
    train_max = train[list(features)].max()
    scaled = (valid_users[list(features)] - train_min) / (
        train_max - train_min
    ).replace(0, np.nan)
    return (
        valid_users,
        np.c_[
            scaled.fillna(0.5).to_numpy(float), valid_users.gender.map(genders.index)
        ],
    )


def fit_logistic(x, y, penalty=0.01, weights=None):
    """Intercept and coefficients of the penalised logistic regression, by Newton's method."""
    weights = np.ones(len(y)) if weights is None else weights
    non_constant = x.min(axis=0) < x.max(axis=0)
    design = np.c_[np.ones(len(y)), x[:, non_constant]]
    ridge = np.diag(
        np.r_[0, penalty * np.diag(np.cov(x[:, non_constant].T, aweights=weights))]
    )
    normalized_weights = weights / weights.sum()
    beta = np.zeros(design.shape[1])
    for _ in range(50):
        p = sigmoid(design @ beta)
        gradient = design.T @ (normalized_weights * (p - y)) + ridge @ beta
        beta -= np.linalg.solve(
            (design.T * normalized_weights * p * (1 - p)) @ design + ridge, gradient
        )
    coefficients = np.zeros(x.shape[1])
    coefficients[non_constant] = beta[1:]
    return beta[0], coefficients


def logistic_scores(train, users, balanced=False, penalty=0.01, features=FEATURES):
    """Fit on ``train`` and return the valid ``users`` with their predicted probability in ``score``."""
    valid_train, x = inputs(train, train, features)
    y = valid_train.churned.to_numpy()
    weights = len(y) / (2 * np.bincount(y)[y]) if balanced else None
    intercept, coefficients = fit_logistic(x, y, penalty, weights)
    valid_users, x_users = inputs(train, users, features)
    return valid_users.assign(
        score=sigmoid(intercept + (x_users * coefficients).sum(axis=1))
    )


def sigmoid(margin):
    return np.exp(-np.logaddexp(0, -margin))


def pairwise_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return (np.sign(differences).mean() + 1) / 2 if differences.size else None
