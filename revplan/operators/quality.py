"""Ledger quality checks, one report per landed file.

Each check is a grouped aggregation keyed by ``source_file``; per-column checks
first unpivot the checked columns into (column_name, value) pairs so one
aggregation covers them all, rather than one job per column.  Quartiles are
exact for files of any size; ``ledger_quantiles_approx`` gives mergeable sketch
quartiles in a single pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revplan.functions.columns import ACTUALS_MARK, CATEGORY_LABELS, INF, is_finite
from revplan.functions.quantiles import exact_quantiles
from revplan.session import written
from revplan.sources.tables import DEAL_LEDGER, LEDGER_TEXT_COLUMNS, MONTH_COLUMNS

# The fourteen columns a ledger file must carry.
REQUIRED_COLUMNS = ["revenue_category", "probability_per", *MONTH_COLUMNS]
NUMERIC_COLUMNS = ["probability_per", *MONTH_COLUMNS]


def _long(ledger: DataFrame, columns, value_type="double") -> DataFrame:
    """(source_file, column_name, value) for the given columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in columns])
    return ledger.select("source_file", F.inline(pairs))


def _file_rows(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))


def dq_row_count(ledger: DataFrame, lo: int = 1000, hi: int = 100000) -> DataFrame:
    """Rows per file, table width, required columns present, and whether rows lie in [lo, hi]."""
    present = sum(1 for c in REQUIRED_COLUMNS if c in ledger.columns)
    return _file_rows(ledger).select(
        "source_file",
        "n_rows",
        F.lit(len(ledger.columns)).alias("n_columns"),
        F.lit(present).alias("required_present"),
        F.col("n_rows").between(lo, hi).alias("in_range"),
    )


def dq_nulls(ledger: DataFrame, threshold_pct: float = 20.0) -> DataFrame:
    """Missing share per file and column (null, and NaN for doubles); flags shares above the threshold."""
    doubles = {f.name for f in ledger.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                (F.col(c).isNull() | F.isnan(c) if c in doubles else F.col(c).isNull()).alias("missing"),
            )
            for c in ledger.columns
        ]
    )
    g = ledger.select("source_file", F.inline(pairs)).groupBy("source_file", "column_name").agg(
        F.count_if("missing").alias("n_missing"), F.count(F.lit(1)).alias("n")
    )
    pct = F.lit(100.0) * F.col("n_missing") / F.col("n")
    return g.select("source_file", "column_name", "n_missing", pct.alias("missing_pct"), (pct > threshold_pct).alias("flagged"))


def zero_row_flag() -> F.Column:
    """True when each monthly amount is 0 or null."""
    out = F.lit(True)
    for c in MONTH_COLUMNS:
        out = out & (F.col(c).isNull() | (F.col(c) == 0.0))
    return out


def dq_zero_rows(ledger: DataFrame) -> DataFrame:
    """Rows whose twelve amounts are all zero or null, per file and trimmed category."""
    return (
        ledger.filter(zero_row_flag())
        .groupBy("source_file", F.trim("revenue_category").alias("category"))
        .agg(F.count(F.lit(1)).alias("n_zero_rows"))
    )


def dq_describe(ledger: DataFrame, columns=NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of finite values per file and numeric column."""
    long = _long(ledger, columns).withColumn("value", F.when(is_finite("value"), F.col("value")))
    key = ["source_file", "column_name"]
    plain = long.groupBy(*key).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max")
    )
    quartiles = exact_quantiles(ledger, ["source_file"], columns, {"q25": 0.25, "median": 0.5, "q75": 0.75})
    return plain.join(quartiles, key, "left").select(*key, "n", "mean", "std", "min", "q25", "median", "q75", "max")


def dq_duplicates(ledger: DataFrame) -> DataFrame:
    """Copies beyond the first of fully equal rows, per file."""
    distinct = ledger.dropDuplicates().groupBy("source_file").agg(F.count(F.lit(1)).alias("n_distinct"))
    g = _file_rows(ledger).join(distinct, "source_file")
    dup = F.col("n_rows") - F.col("n_distinct")
    return g.select("source_file", "n_rows", dup.alias("duplicate_rows"), (F.lit(100.0) * dup / F.col("n_rows")).alias("duplicate_pct"))


def dq_negatives(ledger: DataFrame) -> DataFrame:
    """Finite negative amounts per file and month column (every file lists all twelve)."""
    long = _long(ledger, MONTH_COLUMNS)
    return long.groupBy("source_file", "column_name").agg(
        F.count_if(is_finite("value") & (F.col("value") < 0)).alias("n_negative")
    )


def dq_infinities(ledger: DataFrame) -> DataFrame:
    """+inf, -inf and NaN counts per file and numeric column (all thirteen columns per file)."""
    long = _long(ledger, NUMERIC_COLUMNS)
    v = F.col("value")
    return long.groupBy("source_file", "column_name").agg(
        F.count_if(v == F.lit(INF)).alias("n_pos_inf"),
        F.count_if(v == F.lit(-INF)).alias("n_neg_inf"),
        F.count_if(F.isnan(v)).alias("n_nan"),
    )


def dq_probability_range(ledger: DataFrame) -> DataFrame:
    """Range of probability values per file and whether they read as fractions, percents or a mix."""
    p = F.when(F.col("probability_per").isNotNull() & ~F.isnan("probability_per"), F.col("probability_per"))
    g = ledger.groupBy("source_file").agg(
        F.count(p).alias("n_values"),
        F.min(p).alias("min"),
        F.max(p).alias("max"),
        F.count_if((p >= 0) & (p <= 1)).alias("n_fraction"),
        F.count_if((p > 1) & (p <= 100)).alias("n_percent"),
        F.count_if((p < 0) | (p > 100)).alias("n_out_of_range"),
    )
    scale = (
        F.when(F.col("n_values") == 0, F.lit(None).cast("string"))
        .when(F.col("n_fraction") == F.col("n_values"), F.lit("fraction"))
        .when(F.col("n_percent") == F.col("n_values"), F.lit("percent"))
        .otherwise(F.lit("mixed"))
    )
    return g.withColumn("scale", scale)


def dq_unknown_categories(ledger: DataFrame) -> DataFrame:
    """Category values not spelled exactly as a known label, null included, with row counts."""
    c = F.col("revenue_category")
    return (
        ledger.filter(c.isNull() | ~c.isin(*CATEGORY_LABELS))
        .groupBy("source_file", "revenue_category")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def dq_whitespace(ledger: DataFrame) -> DataFrame:
    """Text values that begin or end with white space, per file and text column."""
    long = _long(ledger, LEDGER_TEXT_COLUMNS, "string")
    padded = F.col("value").rlike(r"(?U)^\s|\s\z")
    return long.groupBy("source_file", "column_name").agg(
        F.count_if(F.col("value").isNotNull() & padded).alias("n_padded")
    )


def dq_dead_columns(ledger: DataFrame) -> DataFrame:
    """Required columns with no value at all in a file (NaN counts as empty)."""
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                (F.col(c).isNotNull() & ~F.isnan(c) if c in NUMERIC_COLUMNS else F.col(c).isNotNull()).alias("has"),
            )
            for c in REQUIRED_COLUMNS
        ]
    )
    g = ledger.select("source_file", F.inline(pairs)).groupBy("source_file", "column_name").agg(F.max("has").alias("any_value"))
    return g.filter(~F.col("any_value")).select("source_file", "column_name")


def _beyond_fences(ledger: DataFrame, quartiles: DataFrame, k: float) -> DataFrame:
    """Amounts more than ``k`` interquartile ranges outside the quartiles q1 and q3 of their file and column."""
    spread = F.col("q3") - F.col("q1")
    fences = quartiles.withColumns({"lower": F.col("q1") - k * spread, "upper": F.col("q3") + k * spread})
    bounds = fences.groupBy("source_file").agg(
        *[F.any_value(F.when(F.col("column_name") == c, F.struct("lower", "upper")), True).alias(f"{c}__bounds") for c in MONTH_COLUMNS]
    )
    amounts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.col(f"{c}__bounds").alias("b")) for c in MONTH_COLUMNS])
    hits = ledger.select("source_file", *MONTH_COLUMNS).join(bounds, "source_file").select("source_file", F.inline(amounts)).where(
        is_finite("value") & ((F.col("value") < F.col("b.lower")) | (F.col("value") > F.col("b.upper")))
    )
    counts = hits.groupBy("source_file", "column_name").agg(F.count(F.lit(1)).alias("n_outliers"))
    return fences.join(counts, ["source_file", "column_name"], "left").withColumn("n_outliers", F.coalesce("n_outliers", F.lit(0)))


def dq_outliers(ledger: DataFrame, k: float = 3.0) -> DataFrame:
    """Amounts beyond k interquartile ranges outside the quartiles, per file and month column."""
    key = ["source_file", "column_name"]
    quartiles = exact_quantiles(ledger, ["source_file"], MONTH_COLUMNS, {"q1": 0.25, "q3": 0.75})
    every = ledger.select("source_file").distinct().select("source_file", F.explode(F.array(*[F.lit(c) for c in MONTH_COLUMNS])).alias("column_name"))
    return _beyond_fences(ledger, every.join(quartiles, key, "left"), k).select(*key, "q1", "q3", "lower", "upper", "n_outliers")


def dq_sample(ledger: DataFrame, rows: int = 5) -> DataFrame:
    """A fixed sample of each file: of every one of ``rows`` classes of row hashes, the row with the smallest hash.

    Finding the hashes takes one aggregation of whole numbers; no rows are sorted or gathered for it.
    """
    hashed = ledger.withColumn("row_hash", F.xxhash64(*ledger.columns))
    chosen = hashed.groupBy("source_file", F.pmod("row_hash", F.lit(rows)).alias("class")).agg(F.min("row_hash").alias("row_hash"))
    # Written, so that its size is known: while it is small, the ledger's rows stay where they are and aren't shuffled to find it.
    chosen = written(chosen.drop("class"), "sample-hashes")
    return hashed.join(chosen, ["source_file", "row_hash"], "left_semi").dropDuplicates(["source_file", "row_hash"]).drop("row_hash")


def _plain_decimal(text: F.Column) -> F.Column:
    """A double's shortest text without an exponent."""
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.0$", "")
    power = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).cast("int")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    plain, places = F.replace(digits, F.lit("."), F.lit("")), F.greatest(F.length(digits) - 2, F.lit(0))
    large = F.when(power >= places, F.concat(F.rpad(plain, power + 1, "0"), F.lit(".0"))).otherwise(
        F.concat(F.substr(plain, F.lit(1), power + 1), F.lit("."), F.substr(plain, power + 2))
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), plain)
    return F.when(~text.contains("E"), text).otherwise(F.concat(sign, F.when(power >= 0, large).otherwise(small)))


def dq_constant_columns(ledger: DataFrame) -> DataFrame:
    """Columns whose non-null, non-NaN values are all equal within a file, with that value."""
    types = {f.name: f.dataType for f in ledger.schema.fields}
    checked = [c for c in ledger.columns if c not in ("source_file", "file_modified_at")]
    pairs = []
    for c in checked:
        dt = types[c]
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            # Adding 0.0 makes -0.0 and 0.0, which are equal, print alike.
            valid, text = F.col(c).isNotNull() & ~F.isnan(c), F.col(c) + F.lit(0.0)
        else:
            valid, text = F.col(c).isNotNull(), F.col(c)
        pairs.append(F.struct(F.lit(c).alias("column_name"), F.when(valid, text.cast("string")).alias("v")))
    long = ledger.select("source_file", F.inline(F.array(*pairs)))
    g = long.groupBy("source_file", "column_name").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    return g.filter(F.col("lo").isNotNull() & (F.col("lo") == F.col("hi"))).select(
        "source_file", "column_name", F.when(F.col("column_name").isin(NUMERIC_COLUMNS), _plain_decimal(F.col("lo"))).otherwise(F.col("lo")).alias("value")
    )


def ledger_quantiles_approx(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch quartiles of finite amounts per file and month column; mergeable, so any size fits.

    With the default accuracy the rank error is at most n/10000, well inside one
    percent of the exact rank.
    """
    long = _long(ledger, MONTH_COLUMNS).withColumn("value", F.when(is_finite("value"), F.col("value")))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    g = long.groupBy("source_file", "column_name").agg(F.count("value").alias("n"), q.alias("q"))
    return g.select(
        "source_file",
        "column_name",
        "n",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
    )


def _missing(c: str, doubles) -> F.Column:
    return F.col(c).isNull() | F.isnan(c) if c in doubles else F.col(c).isNull()


@dataclass(frozen=True)
class Layout:
    """How a ledger table departs from the declared columns."""

    rows: DataFrame
    missing: list[str]
    misspelt: list[str]
    other: list[str]


def declared_layout(ledger: DataFrame) -> Layout:
    """The ledger under its declared names and types, and what was wrong with its own.

    Headers may differ in case and outer spaces.  A missing column is null.  ``n_unreadable``
    counts a row's texts in number columns that are no numbers.
    """
    headers = {name.strip().lower(): name for name in reversed(ledger.columns)}
    unreadable, columns = [F.lit(0)], []
    for field in DEAL_LEDGER.fields:
        own = F.col(f"`{headers[field.name]}`") if field.name in headers else F.lit(None)
        typed = own.try_cast(field.dataType)
        if field.name in NUMERIC_COLUMNS and field.name in headers and isinstance(ledger.schema[headers[field.name]].dataType, T.StringType):
            unreadable.append(((F.trim(own) != "") & typed.isNull()).cast("int"))
        columns.append(typed.alias(field.name))
    names = [f.name for f in DEAL_LEDGER.fields]
    total = sum((F.coalesce(u, F.lit(0)) for u in unreadable[1:]), unreadable[0])
    return Layout(
        ledger.select(*columns, total.alias("n_unreadable")), [c for c in REQUIRED_COLUMNS if c not in headers],
        [c for c in REQUIRED_COLUMNS if headers.get(c, c) != c], [headers[c] for c in headers if c not in names],
    )


def _missing(c: str) -> F.Column:
    return F.col(c).isNull() | F.isnan(c) if c in NUMERIC_COLUMNS else F.col(c).isNull()


def file_profile(rows: DataFrame) -> DataFrame:
    """Per-file counts behind the counting checks, from one aggregation pass over a declared layout's rows.

    All are plain counts, so map-side partial aggregation shrinks each task's
    output to one row per file before the shuffle, however many rows a file holds.
    """
    columns = [f.name for f in DEAL_LEDGER.fields]
    cat = F.col("revenue_category")
    p = F.when(~_missing("probability_per"), F.col("probability_per"))
    padded = [F.col(c).rlike(r"(?U)^\s|\s\z") for c in LEDGER_TEXT_COLUMNS]
    bad_number = [F.abs(F.col(c)).isin(INF, float("nan")) for c in NUMERIC_COLUMNS]
    total = lambda flags: F.sum(sum((F.coalesce(x.cast("int"), F.lit(0)) for x in flags), F.lit(0)))
    g = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(_missing(c)).alias(f"_miss_{i}") for i, c in enumerate(columns)],
        F.count_if(cat.isNull() | ~cat.isin(*CATEGORY_LABELS)).alias("n_unknown"),
        F.sum("n_unreadable").alias("n_unreadable"),
        F.count_if(zero_row_flag() & (F.trim(cat) != ACTUALS_MARK)).alias("n_zero_rows"),
        total(padded).alias("n_padded"),
        total(bad_number).alias("n_bad_number"),
        F.count(p).alias("n_prob"),
        F.count_if((p >= 0) & (p <= 1)).alias("n_fraction"),
        F.count_if((p > 1) & (p <= 100)).alias("n_percent"),
        F.count_if((p < 0) | (p > 100)).alias("n_out_of_range"),
        total([is_finite(c) & (F.col(c) < 0) for c in MONTH_COLUMNS]).alias("n_negative"),
        total([is_finite(c) for c in MONTH_COLUMNS]).alias("n_amounts"),
    )
    missing = {c: F.col(f"_miss_{i}") for i, c in enumerate(columns)}
    scale = (
        F.when(F.col("n_prob") == 0, F.lit(None).cast("string"))
        .when(F.col("n_fraction") == F.col("n_prob"), F.lit("fraction"))
        .when(F.col("n_percent") == F.col("n_prob"), F.lit("percent"))
        .otherwise(F.lit("mixed"))
    )
    named = lambda flags: F.array_compact(F.array(*[F.when(flag, F.lit(c)) for c, flag in flags.items()]))
    return g.select(
        *[c for c in g.columns if not c.startswith("_miss_")], scale.alias("prob_scale"),
        named({c: F.lit(100.0) * m / F.col("n_rows") > 20.0 for c, m in missing.items()}).alias("sparse"),
        named({c: missing[c] == F.col("n_rows") for c in REQUIRED_COLUMNS}).alias("dead"),
    )


def _file_statistics(rows: DataFrame) -> DataFrame:
    """Per file: statistics of each numeric column, how many amounts lie far out, and columns without spread."""
    stats = written(dq_describe(rows), "file-statistics")
    quartiles = stats.where(F.col("column_name") != "probability_per").select("source_file", "column_name", F.col("q25").alias("q1"), F.col("q75").alias("q3"))
    far = _beyond_fences(rows, quartiles, 3.0).groupBy("source_file").agg(F.sum("n_outliers").alias("n_outliers"))
    columns = [c for c in stats.columns if c != "source_file"]
    per_file = stats.groupBy("source_file").agg(
        F.sort_array(F.collect_list(F.struct(*columns))).alias("statistics"),
        F.sort_array(F.collect_list(F.when(F.col("n") < 2, F.col("column_name")))).alias("thin"),
        F.sort_array(F.collect_list(F.when((F.col("n") >= 2) & (F.col("min") == F.col("max")), F.col("column_name")))).alias("constant"),
    )
    return per_file.join(far, "source_file", "left")


def file_checks(ledger: DataFrame, gate: float = 50.0, distinct: DataFrame | None = None) -> DataFrame:
    """One row per file: its health score, counts of failed and doubtful checks, and all twenty ``checks``.

    ``distinct`` holds the ledger's rows without their repeats, if the caller has them.

    Each check has a name, a value, a status (pass, warn or fail) and a detail
    that names columns or holds statistics, category shares or sample rows as
    JSON.  The thresholds are this engine's own choice.  The last check is the
    score itself: 100 times the mean over the others, a warning counting half.
    """
    layout = declared_layout(ledger)
    rows = layout.rows
    distinct = (rows.dropDuplicates() if distinct is None else distinct).groupBy("source_file").agg(F.count(F.lit(1)).alias("n_distinct"))
    shares = rows.groupBy("source_file", F.trim("revenue_category").alias("category")).agg(F.count(F.lit(1)).alias("rows")).groupBy("source_file").agg(
        F.max("rows").alias("largest"), F.sort_array(F.collect_list(F.struct("rows", "category")), asc=False).alias("categories")
    )
    sample = dq_sample(rows.drop("n_unreadable"))
    sample = sample.groupBy("source_file").agg(F.collect_list(F.struct(*[c for c in sample.columns if c != "source_file"])).alias("sample"))
    # Written, since the typical size and the checks both need it.
    prof = written(file_profile(rows), "file-profile")
    typical = F.broadcast(prof.agg(F.percentile_approx("n_rows", 0.5).alias("typical")))
    for more in (distinct, _file_statistics(rows), shares, sample):
        prof = prof.join(more, "source_file", "left")
    n, never = F.col, F.lit(False)

    def check(name, value, fail=never, warn=never, detail=F.lit(None)):
        status = F.when(fail, F.lit("fail")).when(warn, F.lit("warn")).otherwise(F.lit("pass"))
        return F.struct(F.lit(name).alias("check"), value.cast("double").alias("value"), status.alias("status"), detail.cast("string").alias("detail"))

    def listing(name, columns, **status):
        found = F.array(*[F.lit(c) for c in columns]).cast("array<string>") if isinstance(columns, list) else F.col(columns)
        return check(name, F.size(found), **{k: F.size(found) > 0 for k in status}, detail=F.array_join(found, ", "))

    copies = n("n_rows") - n("n_distinct")
    share = lambda part, whole: F.coalesce(F.try_divide(F.lit(100.0) * part, whole), F.lit(0.0))
    checks = F.array(
        listing("shape", layout.other, warn=True),
        listing("required_columns", layout.missing, fail=True),
        listing("nulls", "sparse", warn=True),
        check("types", n("n_unreadable"), fail=n("n_unreadable") > 0),
        check("zero_rows", n("n_zero_rows"), warn=n("n_zero_rows") > 0),
        check("category_share", share(n("largest"), n("n_rows")), warn=n("largest") > 0.9 * n("n_rows"), detail=F.to_json("categories")),
        check("statistics", F.size("thin"), warn=F.size("thin") > 0, detail=F.to_json("statistics")),
        check("sample", F.size("sample"), warn=n("n_rows") < 5, detail=F.to_json("sample")),
        check("duplicates", share(copies, n("n_rows")), fail=copies > 0.1 * n("n_rows"), warn=copies > 0),
        check("row_range", n("n_rows"), warn=(n("n_rows") < 0.1 * n("typical")) | (n("n_rows") > 10 * n("typical"))),
        listing("column_names", layout.misspelt, warn=True),
        check("negatives", n("n_negative"), warn=n("n_negative") > 0.1 * n("n_amounts")),
        check("infinities", n("n_bad_number"), warn=n("n_bad_number") > 0),
        check("probability_range", n("n_out_of_range"), warn=(n("n_out_of_range") > 0) | (n("prob_scale") == "mixed"), detail=n("prob_scale")),
        check("unknown_categories", n("n_unknown"), warn=n("n_unknown") > 0),
        check("whitespace", n("n_padded"), warn=n("n_padded") > 0),
        listing("dead_columns", "dead", fail=True),
        check("outliers", n("n_outliers"), warn=n("n_outliers") > 0),
        listing("constant_columns", "constant", warn=True),
    )
    out = prof.join(typical, F.lit(True)).select("source_file", checks.alias("checks"))
    having = lambda status: F.size(F.filter("checks", lambda c: c["status"] == status))
    out = out.withColumns({"n_fail": having("fail"), "n_warn": having("warn"), "n_checks": F.size("checks") + 1})
    score = F.lit(100.0) * (F.size("checks") - n("n_fail") - 0.5 * n("n_warn")) / F.size("checks")
    out = out.withColumn("health_score", score).withColumn("may_run", n("health_score") >= gate)
    return out.withColumn("checks", F.concat("checks", F.array(check("health_score", n("health_score"), fail=~n("may_run")))))


def quality_report(ledger: DataFrame, gate: float = 50.0, root: str = "monthly_data/") -> DataFrame:
    """Every check of every file beside the file's vintage, health score and gate decision."""
    from revplan.operators.ledger import with_vintage

    return with_vintage(file_checks(ledger, gate), root).select(
        "source_file", "vintage_year", "vintage_month", F.inline("checks"), "health_score", "n_checks", "n_fail", "n_warn", "may_run"
    )


def dq_health_score(ledger: DataFrame, gate: float = 50.0, root: str = "monthly_data/", distinct: DataFrame | None = None) -> DataFrame:
    """One 0-100 score per file and whether it may run: its score must reach ``gate``."""
    from revplan.operators.ledger import with_vintage

    return with_vintage(file_checks(ledger, gate, distinct), root).select(
        "source_file", "vintage_year", "vintage_month", "health_score", "n_checks", "n_fail", "n_warn", "may_run"
    )


def gate_files(ledger: DataFrame, scores: DataFrame) -> DataFrame:
    """Only the rows of files allowed to run."""
    return ledger.join(scores.filter("may_run").select("source_file"), "source_file", "left_semi")


# Reference SQL (DuckDB dialect) over the raw ``deal_ledger`` table, stating what
# the checks above return; tests compare the Spark results with it.

DUPLICATE_ROWS_SQL = """
WITH counted AS (SELECT source_file, COUNT(*) AS n_rows FROM deal_ledger GROUP BY source_file),
     distinct_rows AS (SELECT source_file, COUNT(*) AS n_distinct FROM (SELECT DISTINCT * FROM deal_ledger) GROUP BY source_file)
SELECT source_file, n_rows, n_rows - n_distinct AS duplicate_rows, 100.0 * (n_rows - n_distinct) / n_rows AS duplicate_pct
FROM counted JOIN distinct_rows USING (source_file)
"""

NEGATIVE_AMOUNTS_SQL = """
SELECT source_file, column_name, COUNT(*) FILTER (WHERE isfinite(value) AND value < 0) AS n_negative
FROM (
  SELECT source_file,
         UNNEST(['forecast_jan', 'forecast_feb', 'forecast_mar', 'forecast_apr', 'forecast_may', 'forecast_jun',
                 'forecast_jul', 'forecast_aug', 'forecast_sep', 'forecast_oct', 'forecast_nov', 'forecast_dec']) AS column_name,
         UNNEST([forecast_jan, forecast_feb, forecast_mar, forecast_apr, forecast_may, forecast_jun,
                 forecast_jul, forecast_aug, forecast_sep, forecast_oct, forecast_nov, forecast_dec]) AS value
  FROM deal_ledger
)
GROUP BY source_file, column_name
"""

FILE_ROW_COUNTS_SQL = """
WITH cols AS (SELECT column_name FROM information_schema.columns WHERE table_name = 'deal_ledger')
SELECT source_file, COUNT(*) AS n_rows,
       CAST((SELECT COUNT(*) FROM cols) AS INTEGER) AS n_columns,
       CAST((SELECT COUNT(*) FROM cols WHERE column_name IN (
           'revenue_category', 'probability_per', 'forecast_jan', 'forecast_feb', 'forecast_mar', 'forecast_apr',
           'forecast_may', 'forecast_jun', 'forecast_jul', 'forecast_aug', 'forecast_sep', 'forecast_oct',
           'forecast_nov', 'forecast_dec')) AS INTEGER) AS required_present,
       COUNT(*) BETWEEN 1000 AND 100000 AS in_range
FROM deal_ledger
GROUP BY source_file
"""
