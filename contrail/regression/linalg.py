"""Small dense linear algebra on p x p summaries (runs on the Spark driver or inside a task).

The least-squares fit works in centred, scaled coordinates Z = X M, where M
leaves the intercept alone and maps every other column to (x - mean) / std.
That turns a Gram matrix with a condition number near 1e10 into one near 30
over its non-null directions, so rank is detected reliably.  The minimum-norm
solution in the original coordinates is then beta = R gamma with
R = (I - Q Q') M, Q an orthonormal basis of M times the null eigenvectors of
Z'Z, and every X-side quantity maps the same way (G+ = R (Z'Z)+ R').
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

RANK_TOL = 1e-10


def tri_size(p: int) -> int:
    return p * (p + 1) // 2


def pack_upper(a: np.ndarray) -> np.ndarray:
    iu = np.triu_indices(a.shape[0])
    return a[iu]


def unpack_upper(v: np.ndarray, p: int) -> np.ndarray:
    a = np.zeros((p, p))
    iu = np.triu_indices(p)
    a[iu] = v
    return a + np.triu(a, 1).T


def scale_matrix(mean: np.ndarray, scale: np.ndarray, intercept: int | None) -> np.ndarray:
    """M with Z = X M: column j -> (x_j - mean_j * x_intercept) / scale_j."""
    p = len(mean)
    m = np.zeros((p, p))
    for j in range(p):
        if j == intercept:
            m[j, j] = 1.0
            continue
        m[j, j] = 1.0 / scale[j]
        if intercept is not None:
            m[intercept, j] = -mean[j] / scale[j]
    return m


@dataclass
class Solution:
    gamma: np.ndarray       # coefficients in Z coordinates
    pinv_z: np.ndarray      # (Z'Z)+
    beta: np.ndarray        # minimum-norm coefficients in X coordinates
    r: np.ndarray           # R = (I - Q Q') M
    rank: int
    identified: np.ndarray  # True where the coefficient is unique among LS solutions
    cond: float             # condition number over the non-null directions (scaled design)


def solve_min_norm(ztz: np.ndarray, zty: np.ndarray, m: np.ndarray, tol: float = RANK_TOL) -> Solution:
    p = ztz.shape[0]
    w, v = np.linalg.eigh((ztz + ztz.T) / 2.0)
    top = float(w.max()) if p else 0.0
    keep = w > tol * top if top > 0 else np.zeros(p, dtype=bool)
    vk = v[:, keep]
    pinv_z = (vk / w[keep]) @ vk.T
    gamma = pinv_z @ zty
    null = m @ v[:, ~keep]
    if null.shape[1]:
        q, _ = np.linalg.qr(null)
        proj = np.eye(p) - q @ q.T
        identified = np.linalg.norm(q, axis=1) < 1e-8
    else:
        proj = np.eye(p)
        identified = np.ones(p, dtype=bool)
    r = proj @ m
    beta = r @ gamma
    cond = math.sqrt(top / float(w[keep].min())) if keep.any() else float("nan")
    return Solution(gamma, pinv_z, beta, r, int(keep.sum()), identified, cond)


def pinv_rank(a: np.ndarray) -> tuple[np.ndarray, int]:
    """Pseudo-inverse and numerical rank of a symmetric matrix (NumPy's default tolerance)."""
    a = (a + a.T) / 2.0
    w, v = np.linalg.eigh(a)
    if not len(w):
        return a, 0
    tol = np.abs(w).max() * len(w) * np.finfo(float).eps
    keep = np.abs(w) > tol
    vk = v[:, keep]
    return (vk / w[keep]) @ vk.T, int(keep.sum())


# ---- distributions used by the inference tables -------------------------------------------

def normal_sf(x: float) -> float:
    return 0.5 * math.erfc(x / math.sqrt(2.0))


def two_sided_normal_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def _beta_fraction(a: float, b: float, x: float) -> float:
    """The continued fraction 1 / (1 + d1 / (1 + d2 / ...)) of the incomplete beta function (DLMF 8.17.22).

    It is evaluated from its end; the number of levels doubles until the value stands still.
    """
    levels, value, before = 64, 0.0, math.inf
    while abs(value - before) > 1e-15 * abs(value) and levels < 1 << 22:
        before, tail = value, 0.0
        for n in range(levels, 0, -1):
            m, odd = divmod(n, 2)
            top = -(a + m) * (a + b + m) if odd else m * (b - m)
            tail = top * x / ((a + n - 1) * (a + n)) / (1.0 + tail)
        value, levels = 1.0 / (1.0 + tail), 2 * levels
    return value


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if not 0.0 < x < 1.0:
        return float(x >= 1.0)
    if x > (a + 1.0) / (a + b + 2.0):      # the fraction converges fast on the other side of the mean
        return 1.0 - betainc(b, a, 1.0 - x)
    log_front = a * math.log(x) + b * math.log1p(-x) + math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    return math.exp(log_front) / a * _beta_fraction(a, b, x)


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail of the F distribution with (d1, d2) degrees of freedom."""
    if not (f > 0):
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def skew_z(skew: float, n: int) -> float:
    """The skewness of a normal sample as a standard normal deviate (D'Agostino 1970), for n >= 8.

    Skewness is taken to follow Johnson's S_U curve with the same variance and kurtosis.
    """
    variance = 6.0 * (n - 2) / ((n + 1) * (n + 3))
    kurtosis = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    spread = math.sqrt(2.0 * kurtosis - 2.0) - 1.0
    return math.asinh(skew * math.sqrt((spread - 1.0) / (2.0 * variance))) / math.sqrt(math.log(spread) / 2.0)


def kurtosis_z(kurt: float, n: int) -> float:
    """The (non-excess) kurtosis of a normal sample as a standard normal deviate (Anscombe and Glynn 1983).

    Kurtosis is taken to follow a shifted inverse chi-square with the same first three moments, whose cube
    root is nearly normal.
    """
    mean = 3.0 - 6.0 / (n + 1)
    deviation = math.sqrt(24.0 * n * (n - 2) * (n - 3) / ((n + 3) * (n + 5))) / (n + 1)
    asymmetry = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    inverse = 2.0 / asymmetry
    freedom = 6.0 + 4.0 * inverse * (inverse + math.hypot(1.0, inverse))
    share = 1.0 + (kurt - mean) / deviation * math.sqrt(2.0 / (freedom - 4.0))
    if share == 0.0:
        return math.nan
    error = 2.0 / (9.0 * freedom)
    return (1.0 - error - math.cbrt((1.0 - 2.0 / freedom) / share)) / math.sqrt(error)
