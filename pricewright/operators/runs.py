"""Experiment tracking queries over model runs and their logged entries.

A run may log the same parameter, metric or tag many times. The latest entry takes precedence, even
if its value is null.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from pricewright.functions.numbers import parse_integer, parse_number
from pricewright.operators.keyed import join_lookup
from pricewright.operators.series import (
    RANGE_COLUMN,
    Series,
    checkpoint_range_partitions,
    running_min,
    next_row,
    apply_series_functions,
    sum_before,
)

CANDIDATE_TAG = "model_type"
CANDIDATE_TAG_VALUE = "production_candidate"

# Per-symbol experiments are named with this prefix followed by the symbol.
SYMBOL_EXPERIMENT_PREFIX = "trend_"

# Sorting by age and then run_id puts the most recently started run first, which is the one served.
AGE_EXPR = "-unix_micros(start_time) AS age"

_LATEST_VALUE_EXPR = "max_by(entry_value, (logged_at, entry_id))"
_INTEGER_PARAMS = ("n_estimators", "max_depth")
_FLOAT_PARAMS = ("learning_rate", "subsample", "colsample_bytree")


def build_run_records(runs_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Add each run's latest ``params``, ``metrics`` and ``tags`` as maps keyed by name."""
    latest_df = (
        entries_df.filter("kind IN ('param', 'metric', 'tag')")
        .groupBy("run_id", "kind", "entry_name")
        .agg(expr(f"{_LATEST_VALUE_EXPR} AS value"))
    )

    def collect_map(kind: str, value: Column) -> Column:
        entry = when(col("kind") == kind, struct("entry_name", value))
        return map_from_entries(sort_array(collect_list(entry))).alias(f"{kind}s")

    raw_value = col("value")
    return (
        runs_df.join(latest_df, "run_id", "left")
        .groupBy(*runs_df.columns)
        .agg(
            collect_map("param", raw_value),
            collect_map("metric", parse_number(raw_value)),
            collect_map("tag", raw_value),
        )
    )


def flatten_records(records_df: DataFrame) -> DataFrame:
    """Explode run records to one row per entry. A run without entries gets one row of kind none."""

    def build_entries_expr(kind: str, text_expr: str, number_expr: str) -> str:
        fields = f"'{kind}' AS kind, e.key AS name, {text_expr} AS text, {number_expr} AS number"
        return f"transform(map_entries({kind}s), e -> struct({fields}))"

    entry_exprs = (
        build_entries_expr("param", "e.value", "double(NULL)"),
        build_entries_expr("metric", "string(NULL)", "e.value"),
        build_entries_expr("tag", "e.value", "double(NULL)"),
    )
    return records_df.selectExpr(
        "*", f"inline_outer(concat({', '.join(entry_exprs)}))"
    ).selectExpr(
        "run_id",
        "coalesce(kind, 'none') AS kind",
        "coalesce(name, '') AS entry_name",
        "experiment",
        "text AS text_value",
        "number AS metric_value",
    )


def get_latest_candidates(runs_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return each experiment's candidate count and latest candidate, regardless of its score."""
    latest_expr = "min_by((run_id, start_time, model_path), (age, run_id)) FILTER (WHERE is_candidate)"
    return (
        _with_candidate_flag(runs_df, entries_df)
        .groupBy("experiment")
        .agg(
            expr("count_if(is_candidate) AS candidates"),
            expr(f"{latest_expr} AS newest"),
        )
        .select("experiment", "candidates", "newest.*")
    )


def get_best_trials(runs_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Find each study's most accurate finished trial, breaking ties by earliest start time."""
    hyperparams = {name: parse_integer(col(name), "int") for name in _INTEGER_PARAMS}
    hyperparams |= {name: parse_number(col(name)) for name in _FLOAT_PARAMS}
    pivoted_df = _pivot_latest_values(
        entries_df, {"accuracy": "metric", **dict.fromkeys(hyperparams, "param")}
    )
    accuracy = when(col("status") == "FINISHED", parse_number(col("accuracy")))
    best_trial_expr = f"""min_by(struct(run_id AS best_run_id, accuracy, {", ".join(hyperparams)}),
                      (-accuracy, start_time, run_id)) FILTER (WHERE accuracy IS NOT NULL)"""
    return (
        runs_df.filter("parent_run_id IS NOT NULL")
        .join(pivoted_df, "run_id", "left")
        .withColumns({"accuracy": accuracy, **hyperparams})
        .groupBy(col("parent_run_id").alias("study_run_id"))
        .agg(
            expr("count(*) AS trials"),
            expr("count(accuracy) AS scored_trials"),
            expr(f"{best_trial_expr} AS best"),
        )
        .select("study_run_id", "trials", "scored_trials", "best.*")
    )


def compare_candidates(runs_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Compare each candidate with its predecessor and rank it by accuracy within its experiment."""
    key_cols = ["experiment"]
    order_cols = ["age", "run_id"]
    tagged_df = _with_candidate_flag(runs_df, entries_df, "final_accuracy").filter(
        "is_candidate"
    )
    scored_df = tagged_df.select(*key_cols, *order_cols, "final_accuracy")
    candidates_df = checkpoint_range_partitions(scored_df, key_cols, order_cols)
    with_previous_df = apply_series_functions(
        candidates_df,
        Series.by_range(key_cols, order_cols),
        replaced=next_row("run_id", "final_accuracy"),
    )

    # Pre-aggregate by score, so that the rank is a running sum of counts and ties add no work.
    score_counts_df = (
        candidates_df.dropna(subset=["final_accuracy"])
        .groupBy(*key_cols, "final_accuracy", expr("-final_accuracy AS shortfall"))
        .count()
    )
    ranks_df = apply_series_functions(
        checkpoint_range_partitions(score_counts_df, key_cols, ["shortfall"]),
        Series.by_range(key_cols, ["shortfall"]),
        better=sum_before(col("count")),
    ).drop(RANGE_COLUMN)
    return join_lookup(
        with_previous_df, ranks_df, [*key_cols, "final_accuracy"]
    ).selectExpr(
        "run_id",
        "experiment",
        "final_accuracy",
        "replaced.run_id AS previous_run_id",
        "replaced.final_accuracy AS previous_accuracy",
        "final_accuracy < replaced.final_accuracy AS got_worse",
        "int(better + 1) AS accuracy_rank",
    )


def join_candidates_as_of_request(
    requests_df: DataFrame, runs_df: DataFrame, entries_df: DataFrame
) -> DataFrame:
    """As-of join each request to its symbol's latest candidate that had ended by request time.

    Candidates and requests are unioned into one timeline per experiment, and the latest candidate
    so far is forward-filled, which avoids joining each request to every candidate.
    """
    candidate_events_df = (
        _with_candidate_flag(runs_df, entries_df)
        .filter("is_candidate AND end_time IS NOT NULL")
        .groupBy("experiment", col("end_time").alias("time"))
        .agg(expr("min((age, run_id, start_time)) AS candidate"))
    )
    # A prefixed experiment name is never empty, so the empty string is a safe sentinel for null.
    request_events_df = requests_df.selectExpr(
        f"coalesce('{SYMBOL_EXPERIMENT_PREFIX}' || symbol, '') AS experiment",
        "received_at AS time",
        "request_id",
    ).distinct()
    events_df = candidate_events_df.filter("experiment != ''").unionByName(
        request_events_df, allowMissingColumns=True
    )

    # Candidates have a null request_id, so they sort before requests with the same timestamp.
    key_cols = ["experiment"]
    order_cols = ["time", "request_id"]
    timeline_df = apply_series_functions(
        checkpoint_range_partitions(events_df, key_cols, order_cols),
        Series.by_range(key_cols, order_cols),
        served=running_min(col("candidate")),
    )
    return timeline_df.filter("request_id IS NOT NULL").selectExpr(
        "request_id",
        "nullif(experiment, '') AS experiment",
        "served.run_id",
        "served.start_time AS model_start_time",
    )


def _pivot_latest_values(
    entries_df: DataFrame, kind_by_name: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per run, with the latest value of each entry in ``kind_by_name``."""
    predicates = {
        name: f"kind = '{kind}' AND entry_name = '{name}'"
        for name, kind in kind_by_name.items()
    }
    agg_exprs = (
        f"{_LATEST_VALUE_EXPR} FILTER (WHERE {predicate}) AS {name}"
        for name, predicate in predicates.items()
    )
    return (
        entries_df.filter(" OR ".join(predicates.values()))
        .groupBy("run_id")
        .agg(*map(expr, agg_exprs))
    )


def _with_candidate_flag(
    runs_df: DataFrame, entries_df: DataFrame, *metrics: str
) -> DataFrame:
    """Add ``is_candidate``, ``age`` and the named metrics to each run."""
    pivoted_df = _pivot_latest_values(
        entries_df, {CANDIDATE_TAG: "tag", **dict.fromkeys(metrics, "metric")}
    )
    return (
        runs_df.join(pivoted_df, "run_id", "left")
        .selectExpr(
            "*", AGE_EXPR, f"{CANDIDATE_TAG} = '{CANDIDATE_TAG_VALUE}' AS is_candidate"
        )
        .withColumns({name: parse_number(col(name)) for name in metrics})
    )
