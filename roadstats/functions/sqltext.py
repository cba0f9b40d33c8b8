"""Small builders for the DuckDB SQL kept beside each report.

DuckDB rounds doubles in binary; these cast to a wide decimal first so that the expected answers
round half up on the decimal value, as the reports do.
"""

from __future__ import annotations


def r(expr: str, scale: int = 2) -> str:
    """Half-up rounding of a DuckDB expression, as a double."""
    return f"round(({expr})::DECIMAL(38,10), {scale})::DOUBLE"


def pct(part: str, whole: str, scale: int = 2) -> str:
    """`part * 100 / whole` rounded half up; NULL when `whole` is 0."""
    return r(f"({part}) * 100.0 / NULLIF({whole}, 0)", scale)


def corr(x: str, y: str) -> str:
    """Pearson correlation over non-null pairs; NULL for a constant side or < 2 pairs."""
    return r(
        f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
        f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END",
        4,
    )
