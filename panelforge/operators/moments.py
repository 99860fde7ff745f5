"""Central moments and cross-moments that add up over groups, up to the third order.

A group's sums are taken about an anchor, its smallest value, so a series with a large mean and a tiny
spread loses no digits and a constant one has a variance of exactly 0. Groups merge by moving their
sums to a common anchor first. Regressions and the skewness of their residuals follow from the
moments alone, so days are read once and never again to compute residuals.

Expressions are SQL text: a wide set has over fifty sums, which are slow to build column by column.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations_with_replacement
from math import factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Moments:
    """Joint moments of some columns over the rows where all of them are present.

    `columns` are SQL expressions. Sums are named `<name>_n`, `<name>_0`, `<name>_01` and so on by the
    columns multiplied; `<name>_a0` is the first column's anchor.
    """

    def __init__(self, name: str, columns: list[str], order: int = 2, where: str = "true"):
        self.name, self.columns, self.where = name, columns, where
        self.k = len(columns)
        self.products = [p for o in range(1, order + 1) for p in combinations_with_replacement(range(self.k), o)]

    def sum(self, *product: int) -> str:
        return f"{self.name}_" + ("".join(map(str, sorted(product))) or "n")

    def anchor(self, i: int) -> str:
        return f"{self.name}_a{i}"

    def sums(self) -> list[str]:
        return [self.sum(), *[self.sum(*p) for p in self.products]]

    def names(self) -> list[str]:
        return [*self.sums(), *[self.anchor(i) for i in range(self.k)]]

    def about_common_anchor(self, by: str) -> list[str]:
        """Each sum of a group moved to the smallest anchor of all groups with the same `by`, and that anchor; 0 for a group without rows."""
        common = [f"min({self.anchor(i)}) OVER (PARTITION BY {by})" for i in range(self.k)]
        away = [f"({self.anchor(i)} - {c})" for i, c in enumerate(common)]
        out = [f"coalesce({self.sum()}, 0) AS {self.sum()}", *[f"{c} AS {self.anchor(i)}" for i, c in enumerate(common)]]
        for p in self.products:
            terms = []
            for mask in range(1 << len(p)):  # expand the product of (value + distance) over its factors
                moved = [away[i] for j, i in enumerate(p) if mask >> j & 1]
                terms.append(" * ".join([self.sum(*[i for j, i in enumerate(p) if not mask >> j & 1]), *moved]))
            out.append(f"coalesce({' + '.join(terms)}, 0D) AS {self.sum(*p)}")
        return out

    def central(self, *p: int) -> str:
        """Sum of the product of deviations from the means."""
        n, s = f"nullif({self.sum()}, 0)", self.sum
        if len(p) == 2:
            return f"({s(*p)} - {s(p[0])} * {s(p[1])} / {n})"
        a, b, c = p
        return f"({s(*p)} - ({s(a)} * {s(b, c)} + {s(b)} * {s(a, c)} + {s(c)} * {s(a, b)}) / {n} + 2 * {s(a)} * {s(b)} * {s(c)} / {n} / {n})"

    def mean(self, i: int) -> str:
        return f"({self.anchor(i)} + {self.sum(i)} / nullif({self.sum()}, 0))"

    def variance(self, i: int) -> str:
        return f"CASE WHEN {self.sum()} > 1 THEN greatest({self.central(i, i)}, 0D) / ({self.sum()} - 1) END"

    def skewness(self, i: int) -> str:
        """Adjusted sample skewness; NULL for under three rows or a constant."""
        return skewness(self.sum(), self.central(i, i), self.central(i, i, i))


def skewness(n: str, second: str, third: str) -> str:
    """n / ((n - 1)(n - 2)) times the sum of cubed standard scores, from sums of squares and cubes."""
    return f"CASE WHEN {n} > 2 AND {second} > 0 THEN {n} / ({n} - 1) / ({n} - 2) * {third} / power({second} / ({n} - 1), 1.5) END"


def group_sums(df: DataFrame, keys: list[str], sets: list[Moments], *more: str) -> DataFrame:
    """One row per group with the sums of every set, and further aggregates given as SQL.

    Anchors come from a window over the same keys, so the rows are shuffled once.
    """
    by = ", ".join(keys)
    given = [f"CASE WHEN {' AND '.join(f'({c}) IS NOT NULL' for c in m.columns)} AND ({m.where}) THEN {c} END AS _{m.name}{i}"
             for m in sets for i, c in enumerate(m.columns)]
    rows = df.selectExpr("*", *given)
    anchors = [f"min(_{m.name}{i}) OVER (PARTITION BY {by}) AS {m.anchor(i)}" for m in sets for i in range(m.k)]
    moved = [f"_{m.name}{i} - {m.anchor(i)} AS _{m.name}{i}" for m in sets for i in range(m.k)]
    rows = rows.selectExpr("*", *anchors).selectExpr(*df.columns, *[m.anchor(i) for m in sets for i in range(m.k)], *moved)
    out = list(more)
    for m in sets:
        out.append(f"count(_{m.name}0) AS {m.sum()}")
        out += [f"min({m.anchor(i)}) AS {m.anchor(i)}" for i in range(m.k)]
        out += [f"coalesce(sum({' * '.join(f'_{m.name}{i}' for i in p)}), 0D) AS {m.sum(*p)}" for p in m.products]
    return rows.groupBy(*keys).agg(*[F.expr(e) for e in out])


def regression(sums: DataFrame, m: Moments, min_n: int = 1, tol: float = 1e-12) -> DataFrame:
    """Add the least-squares fit of a set's first column on the others, with intercept.

    `<name>_b1`.. are the slopes, `<name>_sse` the squared and `<name>_cubed` the cubed residuals' sum (with
    third-order moments). All are NULL for fewer than `min_n` rows, or too few or collinear ones.
    """
    name, xs = m.name, range(1, m.k)
    cell = lambda i, j: f"_c{i}_{j}"  # row i of the normal equations; column 0 is the right side
    d = sums.selectExpr("*", *[f"{m.central(*sorted((i, j)))} AS {cell(i, j)}" for i in range(m.k) for j in range(m.k)])
    usable = " AND ".join([f"{m.sum()} >= {max(min_n, m.k)}", *[f"_p{i} > {tol} * {cell(i, i)}" for i in xs]])
    # One projection for each column removed: its results are named, so later ones don't repeat their expressions.
    d = d.selectExpr("*", *[f"{cell(i, j)} AS _r{i}_{j}" for i in xs for j in range(m.k)])
    for p in xs:
        rest = [c for c in d.columns if not c.startswith("_r")]
        pivot = f"nullif(_r{p}_{p}, 0)"
        d = d.selectExpr(*rest, f"_r{p}_{p} AS _p{p}", *[f"_r{p}_{j} / {pivot} AS _r{p}_{j}" for j in range(m.k)],
                         *[f"_r{i}_{j}" if i < p else f"_r{i}_{j} - _r{i}_{p} / {pivot} * _r{p}_{j} AS _r{i}_{j}" for i in xs if i != p for j in range(m.k)])
    for p in reversed(xs):
        known = "".join(f" - _r{p}_{j} * _b{j}" for j in xs if j > p)
        d = d.selectExpr("*", f"_r{p}_0{known} AS _b{p}")
    d = d.selectExpr("*", *[f"CASE WHEN {usable} THEN _b{i} END AS {name}_b{i}" for i in xs])
    more = [f"greatest({cell(0, 0)} - {' - '.join(f'{name}_b{i} * {cell(0, i)}' for i in xs)}, 0D * {name}_b1) AS {name}_sse"]
    if any(len(p) == 3 for p in m.products):
        terms = []
        for p in combinations_with_replacement(range(m.k), 3):
            ways = factorial(3)
            for r in Counter(p).values():
                ways //= factorial(r)
            terms.append(" * ".join([str(ways), *[f"(-{name}_b{i})" for i in p if i], m.central(*p)]))
        more.append(f"{' + '.join(terms)} AS {name}_cubed")
    return d.selectExpr(*sums.columns, *[f"{name}_b{i}" for i in xs], *more)


def _unexplained(m: Moments) -> str:
    """The squared residuals' sum; NULL where the fit leaves under a millionth of the variance.

    Third moments of so small a remainder would be mostly rounding.
    """
    return f"(CASE WHEN {m.name}_sse > 1e-6 * {m.central(0, 0)} THEN {m.name}_sse END)"


def residual_risk(m: Moments) -> list[str]:
    """SQL for the residuals' volatility and adjusted skewness, after `regression`; a (nearly) perfect fit has no skewness."""
    n = m.sum()
    return [f"sqrt({m.name}_sse / nullif({n} - {m.k}, 0))", skewness(n, _unexplained(m), f"{m.name}_cubed")]


def coskewness(m: Moments) -> str:
    """SQL for E[e x^2] / (sqrt(E[e^2]) E[x^2]) with the residuals e of a fit on x alone, and x about its mean."""
    joint = f"({m.central(0, 1, 1)} - {m.name}_b1 * {m.central(1, 1, 1)})"
    return f"{joint} / nullif(sqrt({_unexplained(m)} / {m.sum()}) * {m.central(1, 1)}, 0)"
