"""Closed forms for one-feature trend fits, as SQL expressions.

For a series of points ``(x, y)`` with ``a = mean(x*x)`` and ``b = mean(x*y)``
the fits through the origin are:

* linear: ``slope = b / a`` (least squares);
* ridge:  ``slope = 2b / (2a + lambda)``, the minimiser of
  ``mean((s*x - y)^2) + (lambda/2) * s^2``;
* lasso:  ``slope = sign(b) * max(0, 2|b| - lambda) / (2a)``, the minimiser of
  ``mean((s*x - y)^2) + lambda * |s|``.

``gd_slope_sql`` replays a fixed-step gradient descent of 100 steps as one
``aggregate`` over ``sequence(1, steps)``, so it needs no driver loop.
"""

from __future__ import annotations

ALGORITHMS = ("linear", "ridge", "lasso")
DEFAULT_LAMBDA = 100.0
DEFAULT_STEPS = 100


def finite_sql(x: str) -> str:
    """NULL for NaN and infinities (``NaN > limit`` would otherwise be true)."""
    return f"CASE WHEN NOT isnan({x}) AND abs({x}) < double('infinity') THEN {x} END"


def check_algorithm(algo: str) -> str:
    if algo not in ALGORITHMS:
        raise ValueError(f"unknown trend algorithm: {algo!r}; expected one of {ALGORITHMS}")
    return algo


def origin_slope_sql(algo: str, a: str = "a", b: str = "b", lam: float = DEFAULT_LAMBDA) -> str:
    """Slope of the through-origin fit; 0 when ``a = 0`` (a single point)."""
    check_algorithm(algo)
    lam_sql = f"CAST({lam!r} AS DOUBLE)"
    raw = {
        "linear": f"try_divide({b}, {a})",
        "ridge": f"try_divide(2 * {b}, 2 * {a} + {lam_sql})",
        "lasso": f"try_divide(signum({b}) * greatest(0D, 2 * abs({b}) - {lam_sql}), 2 * {a})",
    }[algo]
    return finite_sql(f"CASE WHEN {a} = 0 THEN 0D ELSE {raw} END")


def gd_slope_sql(algo: str, a: str = "a", b: str = "b", step: str = "step_size",
                 lam: float = DEFAULT_LAMBDA, steps: int = DEFAULT_STEPS) -> str:
    """Weight after ``steps`` full-batch descent steps of size ``step / sqrt(t)``."""
    check_algorithm(algo)
    lam_sql = f"CAST({lam!r} AS DOUBLE)"
    h = f"({step} / sqrt(CAST(t AS DOUBLE)))"
    u = f"(w - {h} * 2 * ({a} * w - {b}))"
    update = {
        "linear": u,
        "ridge": f"{u} - {h} * {lam_sql} * w",
        "lasso": f"signum({u}) * greatest(0D, abs({u}) - {h} * {lam_sql})",
    }[algo]
    return f"aggregate(sequence(1, {int(steps)}), 0D, (w, t) -> {update}, w -> {finite_sql('w')})"


def trunc_sql(x: str) -> str:
    """Drop the fraction of a double, keeping it a double (exact above 2^52)."""
    return (f"CASE WHEN abs({x}) >= {float(2**52)!r}D OR isnan({x}) THEN {x} "
            f"ELSE CAST(CAST({x} AS BIGINT) AS DOUBLE) END")
