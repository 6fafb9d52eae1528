"""Independent numpy versions of the fits, used as brute-force references in tests."""

from __future__ import annotations

import hashlib

import numpy as np


def salted_hash(salt: str, key: str) -> int:
    return int(hashlib.md5((salt + key).encode("utf-8")).hexdigest()[:8], 16)


def least_squares(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    a = np.column_stack([np.ones(len(y)), x])
    coef, *_ = np.linalg.lstsq(a, y, rcond=None)
    return float(coef[0]), coef[1:]


def elastic_net(x: np.ndarray, y: np.ndarray, lam: float, alpha: float, iters: int = 50000) -> tuple[float, np.ndarray]:
    """Minimise (1/2n)|y - b - x.beta|^2 + lam*(alpha*sum s_j|beta_j| + (1-alpha)/(2 s_y) sum s_j^2 beta_j^2).

    Coordinate descent on standardised features (population deviations); a
    constant feature gets 0.
    """
    n, p = x.shape
    mx, my = x.mean(0), y.mean()
    sx, sy = x.std(0), y.std()
    live = sx > 0
    z = np.zeros_like(x)
    z[:, live] = (x[:, live] - mx[live]) / sx[live]
    g = np.zeros(p)
    r = y - my
    for _ in range(iters):
        old = g.copy()
        for j in np.flatnonzero(live):
            r += z[:, j] * g[j]
            rho = z[:, j] @ r / n
            g[j] = np.sign(rho) * max(abs(rho) - lam * alpha, 0.0) / (1.0 + lam * (1.0 - alpha) / sy)
            r -= z[:, j] * g[j]
        if np.max(np.abs(g - old)) < 1e-13:
            break
    beta = np.zeros(p)
    beta[live] = g[live] / sx[live]
    return float(my - mx @ beta), beta


def logistic(x: np.ndarray, y: np.ndarray, iters: int = 100) -> tuple[float, np.ndarray]:
    """Maximum-likelihood logistic regression by Newton's method on standardised features."""
    mx, sx = x.mean(0), x.std(0)
    a = np.column_stack([np.ones(len(y)), (x - mx) / sx])
    w = np.zeros(a.shape[1])
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-(a @ w)))
        grad = a.T @ (y - p)
        hess = (a * (p * (1 - p))[:, None]).T @ a
        step = np.linalg.solve(hess, grad)
        w += step
        if np.max(np.abs(step)) < 1e-12:
            break
    beta = w[1:] / sx
    return float(w[0] - mx @ beta), beta
