"""Scalar column builders used across the operators."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-10

# English three-letter month abbreviations, January first; lower case for matching.
MONTH_ABBR = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
# Display names, with September written as 'Sep'.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Ledger revenue categories in their canonical spelling.
CATEGORY_LABELS = ["Committed-Signed", "Committed-Unsigned", "Wtd. Pipeline", "Un-id", "Risk", "Opportunity", "-"]
SIGNED, UNSIGNED, PIPELINE, ACTUALS_MARK = "Committed-Signed", "Committed-Unsigned", "Wtd. Pipeline", "-"
# Categories whose amounts make up revenue: three forecast kinds and the actuals marker.
REVENUE_CATEGORIES = [SIGNED, UNSIGNED, PIPELINE, ACTUALS_MARK]
# Categories removed when a ledger is refined.
EXCLUDED_CATEGORIES = ["Risk", "Opportunity", "Un-id"]

INF = float("inf")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c) -> Column:
    """The value when it is a finite number, else null (NaN and ±inf become null)."""
    c = col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(INF)), F.lit(None).cast("double")).otherwise(c)


def is_finite(c) -> Column:
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def nz(c) -> Column:
    """Null as zero."""
    return F.coalesce(col(c), F.lit(0.0))


def div(a, b) -> Column:
    """a / b, null when b is null or zero (ANSI-safe)."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def ratio_eps(a, b) -> Column:
    """a / (b + 1e-10), the smoothed ratio used by the feature formulas."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double") + F.lit(EPS))


def ratio_pos(a, b) -> Column:
    """a / b when b > 0, else 0."""
    return F.when(col(b) > 0, F.try_divide(col(a), col(b))).otherwise(F.lit(0.0))


def clip(c, lo=None, hi=None) -> Column:
    """Bound a value; null stays null (unlike least/greatest)."""
    c = col(c)
    out = c
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(float(lo))).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(float(hi))).otherwise(out)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(out.cast("double"))


def log1p_safe(c) -> Column:
    """ln(1 + x), null when x <= -1."""
    c = col(c)
    return F.when(c > -1, F.log1p(c))


def sqrt_safe(c) -> Column:
    c = col(c)
    return F.when(c >= 0, F.sqrt(c))


def sign(c) -> Column:
    return F.signum(col(c))


def canonical_category(c="revenue_category") -> Column:
    """Trimmed category; a known label matched ignoring case takes its canonical spelling."""
    t = F.trim(col(c))
    canonical = F.create_map(*[x for label in CATEGORY_LABELS for x in (F.lit(label.lower()), F.lit(label))])
    return F.coalesce(F.try_element_at(canonical, F.lower(t)), t)


def prob_percent(c) -> Column:
    """Probability as a percent: values at most 1 are fractions and are multiplied by 100."""
    c = col(c)
    return F.when(c <= 1, c * 100.0).otherwise(c)


def month_from_text(c) -> Column:
    """Month number from the first three letters of a name, any case; null when not a month."""
    idx = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBR]), F.lower(F.substring(col(c), 1, 3)))
    return F.when(idx > 0, idx.cast("int"))


def month_name(m) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), col(m).cast("int"))


def month_id(year="year", month="month_num") -> Column:
    return (col(year) * 100 + col(month)).cast("int")


def month_index(year="year", month="month_num") -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return (col(year) * 12 + col(month)).cast("int")


def path_vintage(path="path", root: str = "monthly_data/"):
    """(vintage_year, vintage_month) from ``<root><yyyy>/<Mon...>/...``.

    The year is the folder right after the root when it is four digits; the
    month is the next folder, read from its first three letters.  Both are
    null when either cannot be read, or when the path is outside the root.
    """
    p = col(path)
    rest = F.substring(p, len(root) + 1, 1 << 30)
    parts = F.split(rest, "/")
    under = p.startswith(root)
    year_txt = F.element_at(parts, 1)
    has_month_folder = F.size(parts) >= 3
    year = F.when(under & has_month_folder & year_txt.rlike("^[0-9]{4}$"), year_txt.cast("int"))
    month = F.when(under & has_month_folder, month_from_text(F.element_at(parts, 2)))
    ok = year.isNotNull() & month.isNotNull()
    return F.when(ok, year).alias("vintage_year"), F.when(ok, month).alias("vintage_month")


def remaining_months(m="month_num") -> Column:
    return (F.lit(13) - col(m)).cast("int")


def quarter(m="month_num") -> Column:
    return (F.floor((col(m) - 1) / 3) + 1).cast("int")


def calendar_columns(m="month_num") -> dict:
    """Calendar terms that depend on the month number only."""
    m = col(m)
    q = (F.floor((m - 1) / 3) + 1).cast("int")
    return {
        "remaining_months": (F.lit(13) - m).cast("int"),
        "quarter": q,
        "quarter_position": (F.pmod(m - 1, F.lit(3)) + 1).cast("int"),
        "is_q4": (q == 4).cast("int"),
        "is_q2": (q == 2).cast("int"),
        "is_end_of_quarter": m.isin(3, 6, 9, 12).cast("int"),
        "is_quarter_start": m.isin(1, 4, 7, 10).cast("int"),
        "ytd_progress": ((m - 1) / F.lit(11.0)).cast("double"),
        "month_sin": F.sin(F.lit(2 * math.pi) * m / F.lit(12.0)),
    }


def time_decay(x, rem, rate: float) -> Column:
    """x · exp(−rate · (rem − 1)): weight a rest-of-year amount by how far off it is."""
    return col(x) * F.exp(F.lit(-rate) * (col(rem) - 1))


def business_cycle_score(m) -> Column:
    """0 early in the year (months 1-4), 0.5 mid-year (5-8), 1 late (9-12)."""
    m = col(m)
    return F.when(m <= 4, F.lit(0.0)).when(m <= 8, F.lit(0.5)).otherwise(F.lit(1.0))


def format_money(c) -> Column:
    """'$1,234,567.89', or 'N/A' for null."""
    c = col(c)
    return F.when(c.isNull(), F.lit("N/A")).otherwise(
        F.concat(F.when(c < 0, F.lit("-$")).otherwise(F.lit("$")), F.format_number(F.abs(c), 2))
    )


def format_pct(c) -> Column:
    """'+1.23%' / '-4.50%', or 'N/A' for null."""
    c = col(c)
    return F.when(c.isNull(), F.lit("N/A")).otherwise(F.format_string("%+.2f%%", c))
