"""Data quality checks that labelled samples must pass before model training."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from pricewright.functions.numbers import nan_to_null

PASSED = "passed"


class QualityError(ValueError):
    """Raised when data violates a quality rule."""


@dataclass(frozen=True)
class QualityRules:
    """Data quality rules. Null and NaN both count as missing.

    Attributes:
        required: Columns that must exist and contain no missing values.
        above: Exclusive lower bound for each column.
        below: Exclusive upper bound for each column.
    """

    required: tuple[str, ...] = ("alcohol", "malic_acid", "ash", "magnesium", "target")
    above: Mapping[str, float] = field(default_factory=lambda: {"alcohol": 10})
    below: Mapping[str, float] = field(default_factory=lambda: {"magnesium": 200})


SAMPLE_QUALITY_RULES = QualityRules()


def build_quality_report(
    df: DataFrame, rules: QualityRules = SAMPLE_QUALITY_RULES
) -> DataFrame:
    """Check all rules in one scan; return ``rule``, ``column_name``, ``observed``, ``passed``."""

    def build_check(rule: str, name: str, observed: Column, passed: Column) -> Column:
        return struct(
            lit(rule).alias("rule"),
            lit(name).alias("column_name"),
            observed.cast("double").alias("observed"),
            passed.eqNullSafe(True).alias("passed"),
        )

    checks = [build_check("not_empty", "*", count("*"), count("*") > 0)]
    for name in rules.required:
        exists = lit(name in df.columns)
        missing_count = when(exists, _count_missing(df, name))
        checks += [build_check("column_exists", name, exists, exists)]
        checks += [build_check("no_missing", name, missing_count, missing_count == 0)]
    for name, bound in rules.above.items():
        min_value = F.min(_missing_as_null(df, name))
        checks += [build_check("min_above", name, min_value, min_value > bound)]
    for name, bound in rules.below.items():
        max_value = F.max(_missing_as_null(df, name))
        checks += [build_check("max_below", name, max_value, max_value < bound)]
    return df.agg(array(*checks).alias("lines")).select(inline("lines"))


def enforce_quality_rules(
    df: DataFrame, rules: QualityRules = SAMPLE_QUALITY_RULES
) -> DataFrame:
    """Return ``df`` if it passes every rule, or raise a `QualityError` listing all failures."""
    if failures := build_quality_report(df, rules).filter("NOT passed").collect():
        messages = (
            f"{row.rule}({row.column_name}) observed {row.observed}" for row in failures
        )
        raise QualityError(f"The quality gate failed: {'; '.join(messages)}.")
    return df


def validate_groups(
    df: DataFrame, group_col: str, rules: QualityRules = SAMPLE_QUALITY_RULES
) -> DataFrame:
    """Validate each group separately, returning its metrics and the first rule it violates.

    ``verdict`` is missing_values, ``<column>_low``, ``<column>_high`` or passed. A missing column
    is a schema error rather than a group failure, so it raises a `QualityError`.
    """
    if missing_cols := sorted(
        {*rules.required, *rules.above, *rules.below} - set(df.columns)
    ):
        raise QualityError(f"Required columns are absent: {', '.join(missing_cols)}.")
    missing_count = sum(
        (_count_missing(df, name) for name in rules.required), lit(0).cast("bigint")
    )
    metrics_df = df.groupBy(group_col).agg(
        count("*").alias("samples"),
        missing_count.alias("missing_values"),
        *(
            F.min(_missing_as_null(df, name)).alias(f"min_{name}")
            for name in rules.above
        ),
        *(
            F.max(_missing_as_null(df, name)).alias(f"max_{name}")
            for name in rules.below
        ),
    )
    verdict = when(col("missing_values") > 0, "missing_values")
    for name, bound in rules.above.items():
        verdict = verdict.when(col(f"min_{name}") <= bound, f"{name}_low")
    for name, bound in rules.below.items():
        verdict = verdict.when(col(f"max_{name}") >= bound, f"{name}_high")
    return metrics_df.withColumn("verdict", verdict.otherwise(PASSED))


def _missing_as_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null, or all nulls if the column does not exist."""
    data_type = dict(df.dtypes).get(name)
    if data_type is None:
        return lit(None).cast("double")
    return nan_to_null(name) if data_type in ("float", "double") else col(name)


def _count_missing(df: DataFrame, name: str) -> Column:
    return count_if(_missing_as_null(df, name).isNull())
