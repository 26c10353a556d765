"""Column expressions for validating, rating and formatting readmission risk scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnan

from wardcast.policy import AMBER_THRESHOLD, RED_THRESHOLD


def rag_sql(
    risk: str, amber: float = AMBER_THRESHOLD, red: float = RED_THRESHOLD
) -> str:
    """Return SQL rating the unrounded risk as Red, Amber or Green. Note that a null risk is Green."""
    return f"if({risk} >= {float(red)}D, 'Red', if({risk} >= {float(amber)}D, 'Amber', 'Green'))"


def rag(
    risk: str, amber: float = AMBER_THRESHOLD, red: float = RED_THRESHOLD
) -> Column:
    return expr(rag_sql(risk, amber, red))


def risk_percent_sql(risk: str) -> str:
    """Return SQL formatting the risk like ``62.5%``, rounded half away from zero to at most two decimals."""
    # Round before multiplying, as floating-point error can leave the product just below a rounding tie.
    return f"concat(format_number(round({risk}, 4) * 100, '0.##'), '%')"


def risk_percent(risk: str) -> Column:
    return expr(risk_percent_sql(risk))


def is_finite(risk: Column) -> Column:
    """Check whether the risk is a finite number. Never returns null."""
    return risk.isNotNull() & (F.abs(risk) < float("inf"))


def is_probability(risk: Column) -> Column:
    """Check whether the risk is in [0, 1]. Never returns null."""
    return risk.isNotNull() & risk.between(0.0, 1.0)


def is_missing(risk: Column) -> Column:
    return risk.isNull() | isnan(risk)


def is_out_of_range(risk: Column) -> Column:
    """Check whether the risk is a number outside [0, 1]. Never returns null."""
    return ~is_missing(risk) & ~is_probability(risk)
