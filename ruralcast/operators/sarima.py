"""Seasonal ARMA models fitted by exact Gaussian maximum likelihood, many series at once.

The model is ``φ(B) Φ(B^s) y_t = θ(B) Θ(B^s) ε_t`` with no constant, for d = D = 0.
For short calendar series (a few years of months) the exact likelihood is
computed densely: the model's autocovariances come from a small linear system
(Brockwell and Davis, eq. 3.3.8), the Durbin-Levinson recursion turns them into
one-step predictions and their variances (the innovations), and σ² is
concentrated out. Fitted values, residuals and scores use the same innovations.

Spark makes a row of each series, model and starting point, climbs from each and
keeps the highest (see ``operators.seasonal``). This module holds what a task
computes for its rows: every function takes a stack of series, one per row.
Parameters are kept stationary and invertible by the partial-autocorrelation
transform (Monahan 1984). Autoregressive ones run through ``tanh``, which spreads out
the values close to 1 that series with a high mean need; moving-average ones run
through ``sin``, so that a maximum on the edge of the region is a smooth one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

LOG_2PI = math.log(2 * math.pi)


@dataclass(frozen=True)
class Spec:
    """``(p, d, q)(P, D, Q, s)``; only d = D = 0 is supported."""
    p: int
    d: int
    q: int
    P: int
    D: int
    Q: int
    s: int

    @property
    def k(self) -> int:
        return self.p + self.q + self.P + self.Q

    @property
    def label(self) -> str:
        return f"SARIMA({self.p}, {self.d}, {self.q})({self.P}, {self.D}, {self.Q}, {self.s})"

    @property
    def param_names(self) -> list[str]:
        return ([f"ar.L{i}" for i in range(1, self.p + 1)] + [f"ma.L{i}" for i in range(1, self.q + 1)]
                + [f"ar.S.L{self.s * i}" for i in range(1, self.P + 1)]
                + [f"ma.S.L{self.s * i}" for i in range(1, self.Q + 1)])


def parse_spec(label: str) -> Spec:
    """Spec from a label such as ``SARIMA(1, 0, 0)(1, 0, 0, 12)``."""
    inner = label.strip()[len("SARIMA"):].replace(" ", "")
    a, b = inner.split(")(")
    p, d, q = (int(v) for v in a.strip("(").split(","))
    P, D, Q, s = (int(v) for v in b.strip(")").split(","))
    spec = Spec(p, d, q, P, D, Q, s)
    if d or D:
        raise ValueError(f"only stationary models (d = D = 0) are supported, got {label}")
    return spec


# The default model and the candidate grid compared by AIC.
DEFAULT_MODEL = "SARIMA(1, 0, 0)(1, 0, 0, 12)"
CANDIDATE_MODELS = [
    "SARIMA(1, 0, 0)(1, 0, 0, 12)",
    "SARIMA(1, 0, 1)(1, 0, 0, 12)",
    "SARIMA(2, 0, 0)(1, 0, 0, 12)",
    "SARIMA(2, 0, 1)(1, 0, 0, 12)",
    "SARIMA(1, 0, 1)(1, 0, 1, 12)",
]


# ---------------------------------------------------------------------------
# Parameter transforms and polynomials
# ---------------------------------------------------------------------------

def _pacf_to_coefs(r: np.ndarray) -> np.ndarray:
    """Partial autocorrelations (B, m) in (-1, 1) to coefficients of a stationary AR(m)."""
    b, m = r.shape
    phi = np.zeros((b, 0))
    for k in range(m):
        rk = r[:, k:k + 1]
        phi = np.concatenate([phi - rk * phi[:, ::-1], rk], axis=1)
    return phi


def _is_moving(spec: Spec) -> np.ndarray:
    """Which parameters belong to moving-average terms."""
    return np.repeat([False, True, False, True], [spec.p, spec.q, spec.P, spec.Q])


def constrain(spec: Spec, u: np.ndarray) -> np.ndarray:
    """Unconstrained (B, k) to stationary and invertible parameters (B, k)."""
    r = np.where(_is_moving(spec), np.sin(u) * (1 - 1e-9), np.tanh(u))
    out, i = [], 0
    for m, sign in ((spec.p, 1.0), (spec.q, -1.0), (spec.P, 1.0), (spec.Q, -1.0)):
        block = r[:, i:i + m]
        out.append(sign * _pacf_to_coefs(block) if m else block)
        i += m
    return np.concatenate(out, axis=1) if out else r


def _split(spec: Spec, params: np.ndarray):
    p, q, P = spec.p, spec.q, spec.P
    return (params[:, :p], params[:, p:p + q], params[:, p + q:p + q + P], params[:, p + q + P:])


def _poly_mul(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = np.zeros((a.shape[0], a.shape[1] + b.shape[1] - 1))
    for j in range(b.shape[1]):
        out[:, j:j + a.shape[1]] += a * b[:, j:j + 1]
    return out


def _lag_poly(coefs: np.ndarray, step: int, sign: float) -> np.ndarray:
    """``1 + sign * sum_i c_i B^(step*i)`` as coefficient arrays (B, 1 + step*m)."""
    b, m = coefs.shape
    poly = np.zeros((b, 1 + step * m))
    poly[:, 0] = 1.0
    for i in range(m):
        poly[:, step * (i + 1)] = sign * coefs[:, i]
    return poly


def arma_polys(spec: Spec, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """AR coefficients ``a`` (y_t = sum a_i y_{t-i} + ...) and MA coefficients ``b`` (b_0 = 1)."""
    phi, theta, sphi, stheta = _split(spec, params)
    ar = _poly_mul(_lag_poly(phi, 1, -1.0), _lag_poly(sphi, spec.s, -1.0))
    ma = _poly_mul(_lag_poly(theta, 1, 1.0), _lag_poly(stheta, spec.s, 1.0))
    return -ar[:, 1:], ma


_INDICATORS: dict[int, np.ndarray] = {}


def _lag_indicators(pa: int) -> np.ndarray:
    """``E[i-1, k, |k - i|] = 1``: where coefficient ``a_i`` enters row ``k`` of the autocovariance system."""
    if pa not in _INDICATORS:
        e = np.zeros((pa, pa + 1, pa + 1))
        for i in range(1, pa + 1):
            for k in range(pa + 1):
                e[i - 1, k, abs(k - i)] += 1.0
        _INDICATORS[pa] = e
    return _INDICATORS[pa]


def autocovariances(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Autocovariances ``γ(0..n-1)`` of the ARMA process with unit innovation variance."""
    bsz, pa = a.shape
    qb = b.shape[1] - 1
    psi = np.zeros((bsz, qb + 1))
    psi[:, 0] = 1.0
    for j in range(1, qb + 1):
        acc = b[:, j].copy()
        for i in range(1, min(j, pa) + 1):
            acc += a[:, i - 1] * psi[:, j - i]
        psi[:, j] = acc
    top = max(pa, qb) + 1
    rhs = np.zeros((bsz, max(top, n)))
    for k in range(qb + 1):
        rhs[:, k] = np.sum(b[:, k:] * psi[:, :qb + 1 - k], axis=1)
    if not pa:
        return rhs[:, :n]
    m = np.eye(pa + 1)[None, :, :] - (a @ _lag_indicators(pa).reshape(pa, -1)).reshape(bsz, pa + 1, pa + 1)
    gamma = np.zeros((max(n, pa + 1), bsz))  # lags first, which keeps each step below in one piece of memory
    gamma[:pa + 1] = np.linalg.solve(m, rhs[:, :pa + 1, None])[:, :, 0].T
    lags = a.T.copy()
    for k in range(pa + 1, len(gamma)):
        gamma[k] = np.einsum("ib,ib->b", lags, gamma[k - pa:k][::-1]) + rhs[:, k]
    return gamma[:n].T


# ---------------------------------------------------------------------------
# Exact likelihood
# ---------------------------------------------------------------------------

@dataclass
class Innovations:
    loglik: np.ndarray      # concentrated log-likelihood (B,)
    sigma2: np.ndarray      # estimated innovation variance (B,)
    errors: np.ndarray      # one-step prediction errors (B, n)
    scale: np.ndarray       # prediction variances divided by sigma2 (B, n)


def durbin_levinson(gamma: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-step prediction errors and variances of ``y`` given its autocovariances, for each row.

    The Durbin-Levinson recursion solves the Toeplitz prediction equations of
    every order in O(n^2), which equals a Cholesky factorization of the
    covariance matrix. Rows whose covariance is not positive definite are
    flagged.
    """
    bsz, n = y.shape
    gamma, y = np.ascontiguousarray(gamma.T), np.ascontiguousarray(y.T)  # time first, as above
    v, e, phi = np.empty((n, bsz)), np.empty((n, bsz)), np.zeros((n, bsz))
    v[0], e[0] = gamma[0], y[0]
    ok = gamma[0] > 0
    for t in range(1, n):
        prev = phi[:t - 1]
        with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
            kappa = (gamma[t] - np.einsum("jb,jb->b", prev, gamma[t - 1:0:-1])) / v[t - 1]
            phi[:t - 1] = prev - kappa * prev[::-1]
            phi[t - 1] = kappa
            v[t] = v[t - 1] * (1.0 - kappa * kappa)
            ok &= np.isfinite(kappa) & (v[t] > 0)
            e[t] = y[t] - np.einsum("jb,jb->b", phi[:t], y[t - 1::-1])
    return e.T, v.T, ok


def innovations(spec: Spec, params: np.ndarray, y: np.ndarray) -> Innovations:
    """Exact Gaussian likelihood with σ² concentrated out, and the innovations, for each series."""
    bsz, n = y.shape
    a, b = arma_polys(spec, params)
    gamma = autocovariances(a, b, n)
    errors, scale, ok = durbin_levinson(gamma, y)
    with np.errstate(divide="ignore", invalid="ignore"):
        ssq = np.sum(errors * errors / scale, axis=1)
        sigma2 = ssq / n
        loglik = -0.5 * n * (LOG_2PI + np.log(sigma2) + 1.0) - 0.5 * np.sum(np.log(scale), axis=1)
    loglik = np.where(ok & np.isfinite(loglik), loglik, -np.inf)
    return Innovations(loglik, sigma2, errors, scale)


def concentrated_loglik(spec: Spec, u: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Log-likelihoods of unconstrained parameters, a part of the stack at a time so that it stays in the cache."""
    return np.concatenate([innovations(spec, constrain(spec, u[i:i + 1024]), y[i:i + 1024]).loglik for i in range(0, len(u), 1024)])


# ---------------------------------------------------------------------------
# Maximization, batched over series
# ---------------------------------------------------------------------------

# Partial autocorrelations of the grid of starting points, for autoregressive and moving-average terms.
_AR_LEVELS = np.arctanh([-0.6, 0.1, 0.6, 0.93, 0.995])
_MA_LEVELS = np.arcsin([-0.97, -0.5, 0.0, 0.5, 0.97])
#: Hills of the likelihood surface that each series is climbed from.
STARTS = 6


def starting_points(spec: Spec, y: np.ndarray) -> list[np.ndarray]:
    """For each series the highest grid points that top all their neighbours, up to ``STARTS``.

    Likelihoods of models with moving-average terms have several maxima, often
    with an autoregressive term that nearly cancels a moving-average one.
    """
    k, bsz, size = spec.k, len(y), len(_AR_LEVELS)
    levels = [_MA_LEVELS if moving else _AR_LEVELS for moving in _is_moving(spec)]
    points = np.stack([m.ravel() for m in np.meshgrid(*levels, indexing="ij")], axis=1)
    values = np.stack([concentrated_loglik(spec, np.broadcast_to(p, (bsz, k)), y) for p in points])
    surface = values.reshape(*([size] * k), bsz)
    top = np.isfinite(surface)
    for axis in range(k):
        low = np.full_like(surface.take([0], axis), -np.inf)
        inner = surface.take(range(size - 1), axis), surface.take(range(1, size), axis)
        top &= (surface >= np.concatenate([low, inner[0]], axis)) & (surface >= np.concatenate([inner[1], low], axis))
    hills = np.where(top.reshape(values.shape), values, -np.inf)
    best = np.argsort(-hills, axis=0, kind="stable")[:STARTS]
    return [points[own[np.isfinite(hills[own, i])]] for i, own in enumerate(best.T)]


def _derivatives(spec: Spec, u: np.ndarray, fu: np.ndarray, y: np.ndarray,
                 h: float) -> tuple[np.ndarray, np.ndarray]:
    """Central-difference gradient and Hessian at ``u`` for every row, in one stacked evaluation."""
    bsz, k = u.shape
    eye = np.eye(k)
    offsets = [h * eye[i] for i in range(k)] + [-h * eye[i] for i in range(k)]
    pairs = [(i, j) for i in range(k) for j in range(i + 1, k)]
    for i, j in pairs:
        offsets += [h * (eye[i] + eye[j]), h * (eye[i] - eye[j]), -h * (eye[i] - eye[j]), -h * (eye[i] + eye[j])]
    pts = np.concatenate([u + off for off in offsets], axis=0)
    vals = concentrated_loglik(spec, pts, np.tile(y, (len(offsets), 1))).reshape(len(offsets), bsz)
    grad = np.zeros((bsz, k))
    hess = np.zeros((bsz, k, k))
    for i in range(k):
        fp, fm = vals[i], vals[k + i]
        grad[:, i] = (fp - fm) / (2 * h)
        hess[:, i, i] = (fp - 2 * fu + fm) / (h * h)
    for n, (i, j) in enumerate(pairs):
        pp, pm, mp, mm = vals[2 * k + 4 * n: 2 * k + 4 * n + 4]
        hess[:, i, j] = hess[:, j, i] = (pp - pm - mp + mm) / (4 * h * h)
    bad = ~np.isfinite(grad).all(axis=1) | ~np.isfinite(hess).all(axis=(1, 2))
    grad[bad], hess[bad] = 0.0, -eye
    return grad, hess


def _ascent_step(hess: np.ndarray, grad: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """Saddle-free Newton step: the Hessian's eigenvalues by absolute value, plus damping.

    Where the log-likelihood is concave this is the damped Newton step; on
    ridges and near saddle points, common for ARMA likelihoods, it still
    points uphill instead of stalling.
    """
    w, v = np.linalg.eigh(-hess)
    w = np.abs(w)
    floor = 1e-8 * np.maximum(w.max(axis=1, keepdims=True), 1.0)
    inv = 1.0 / (np.maximum(w, floor) + damping[:, None])
    coords = np.einsum("bji,bj->bi", v, grad) * inv
    return np.einsum("bij,bj->bi", v, coords)


def climb(spec: Spec, y: np.ndarray, u: np.ndarray, max_iter: int = 60, h: float = 1e-4,
          tol: float = 1e-7) -> tuple[np.ndarray, np.ndarray]:
    """Estimates (B, k), unconstrained, and their log-likelihoods (B,), each from its own starting point.

    Damped saddle-free Newton steps, on the series that are still improving. A series stops once a step gains less than ``tol`` in log-likelihood
    (Newton's last gain bounds the remaining distance to the maximum near an
    interior optimum; at the boundary of the stationary or invertible region the
    gains shrink geometrically).
    """
    bsz = len(y)
    u = u.copy()
    fu = concentrated_loglik(spec, u, y)
    lam = np.full(bsz, 1e-3)
    active = np.isfinite(fu)
    for _ in range(max_iter):
        idx = np.flatnonzero(active)
        if idx.size == 0:
            break
        ya = y[idx]
        ua, fa, la = u[idx], fu[idx], lam[idx]
        grad, hess = _derivatives(spec, ua, fa, ya, h)
        scale = np.abs(np.diagonal(hess, axis1=1, axis2=2)).max(axis=1) + 1.0
        pending = np.ones(idx.size, dtype=bool)
        gain = np.zeros(idx.size)
        for _attempt in range(8):
            rows = np.flatnonzero(pending)
            if rows.size == 0:
                break
            step = _ascent_step(hess[rows], grad[rows], la[rows] * scale[rows])
            cand = np.clip(ua[rows] + np.clip(step, -2.0, 2.0), -12.0, 12.0)
            fc = concentrated_loglik(spec, cand, ya[rows])
            ok = np.isfinite(fc) & (fc >= fa[rows])
            acc = rows[ok]
            gain[acc] = fc[ok] - fa[acc]
            ua[acc], fa[acc] = cand[ok], fc[ok]
            la[acc] = np.maximum(la[acc] / 10.0, 1e-9)
            la[rows[~ok]] *= 10.0
            pending[acc] = False
        u[idx], fu[idx], lam[idx] = ua, fa, la
        # stop rows that could not improve, or improved by less than tol
        active[idx] = ~pending & (gain > tol)
    return u, fu


def opg_std_errors(spec: Spec, params: np.ndarray, y: np.ndarray, sigma2: np.ndarray,
                   h: float = 1e-5) -> np.ndarray:
    """Standard errors of (params, σ²) from the outer product of per-observation score vectors."""
    bsz, n = y.shape
    k = spec.k

    def contributions(p):
        inn = innovations(spec, p, y)
        v = sigma2[:, None] * inn.scale
        with np.errstate(divide="ignore", invalid="ignore"):
            return -0.5 * (LOG_2PI + np.log(v) + inn.errors ** 2 / v), inn

    _, inn = contributions(params)
    scores = np.zeros((bsz, n, k + 1))
    for i in range(k):
        step = np.zeros_like(params)
        step[:, i] = h
        up, _ = contributions(params + step)
        dn, _ = contributions(params - step)
        scores[:, :, i] = (up - dn) / (2 * h)
    v = sigma2[:, None] * inn.scale
    scores[:, :, k] = -0.5 / sigma2[:, None] + inn.errors ** 2 / (2 * v * sigma2[:, None])
    outer = np.einsum("bti,btj->bij", scores, scores)
    se = np.full((bsz, k + 1), np.nan)
    for b in range(bsz):
        try:
            cov = np.linalg.inv(outer[b])
            d = np.diag(cov)
            se[b] = np.where(d > 0, np.sqrt(np.abs(d)), np.nan)
        except np.linalg.LinAlgError:
            pass
    return se
