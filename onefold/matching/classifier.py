"""Train a classifier on manually reviewed pairs to predict whether two silver rows are the same person.

Each identity column of a pair is assigned a comparison level, from equal to different, and the
levels are the features of a logistic regression. Levels are symmetric and also cover missing
values. There are only a few thousand combinations of them, so training uses one weighted row
per combination regardless of the number of pairs.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.functions.dates import timestamp_ntz_literal
from onefold.functions.logic import with_pushdown_barrier
from onefold.matching.records import IDENTITY_COLUMNS, comparable, join_pair_records
from onefold.matching.reviews import compute_confusion_counts
from onefold.model.identity import is_placeholder
from onefold.session import create_local_dataframe
from onefold.sources.scratch import materialize

MATCH_THRESHOLD = 0.5

# SQL condition on two values `{a}` and `{b}` for each comparison level.
_COMPARISON_CONDITIONS = {
    "missing": "{a} IS NULL OR {b} IS NULL",
    "equal": "{a} = {b}",
    "shortened": "startswith({a}, rtrim('.', {b})) OR startswith({b}, rtrim('.', {a}))",
    "one_edit": "levenshtein(string({a}), string({b}), 1) = 1",
    "two_edits": "levenshtein(string({a}), string({b}), 2) = 2",
    "contained": "contains({a}, {b}) OR contains({b}, {a})",
    "same_start": "substring({a}, 1, 3) = substring({b}, 1, 3)",
    "same_initial": "substring({a}, 1, 1) = substring({b}, 1, 1)",
    "day_for_month": "year({a}) = year({b}) AND day({a}) = month({b}) AND month({a}) = day({b})",
    "neither": "NOT ({a} OR {b})",
    "other": "true",
}

# Each field is assigned the first level whose condition holds. The strongest match is listed first.
COMPARISON_LEVELS = {
    "first_name": (
        "equal",
        "missing",
        "shortened",
        "one_edit",
        "two_edits",
        "same_start",
        "same_initial",
        "other",
    ),
    "last_name": ("equal", "missing", "one_edit", "two_edits", "contained", "other"),
    "date_of_birth": (
        "equal",
        "missing",
        "day_for_month",
        "one_edit",
        "two_edits",
        "other",
    ),
    "ssn_last4": ("equal", "missing", "one_edit", "two_edits", "other"),
    "zip_code": ("equal", "missing", "other"),
    "is_placeholder": ("neither", "other"),
}


def build_matcher_record() -> Column:
    """Build a struct of the fields of a silver row that the matcher compares."""
    return F.struct(
        *map(comparable, IDENTITY_COLUMNS), is_placeholder().alias("is_placeholder")
    )


def _compute_comparison_levels() -> dict[str, Column]:
    """Return each field's comparison level index, for rows with `left` and `right` matcher records."""

    def build_level_expr(field: str, levels: tuple[str, ...]) -> Column:
        conditions = (
            _COMPARISON_CONDITIONS[name].format(a=f"left.{field}", b=f"right.{field}")
            for name in levels
        )
        return F.expr(
            f"CASE {' '.join(f'WHEN {condition} THEN {i}' for i, condition in enumerate(conditions))} END"
        )

    return {
        field: build_level_expr(field, levels)
        for field, levels in COMPARISON_LEVELS.items()
    }


def _build_features() -> Column:
    """One-hot encode the comparison level columns into a feature vector."""
    indicators = (
        f"double({field} = {i})"
        for field, levels in COMPARISON_LEVELS.items()
        for i in range(len(levels))
    )
    return array_to_vector(F.expr(f"array({', '.join(indicators)})"))


def train_matcher(reviews: DataFrame, silver: DataFrame, model_path: str) -> None:
    """Fit a matcher on the labelled reviews whose rows exist in silver, and save it to a new path."""
    level_columns = _compute_comparison_levels()
    labelled = join_pair_records(
        reviews.filter("is_match IS NOT NULL"), silver, build_matcher_record()
    )
    examples = (
        labelled.withColumns(level_columns)
        .groupBy(*level_columns, F.col("is_match").cast("double").alias("label"))
        .count()
    )
    # One synthetic match and one non-match give a sensible model even if the reviews have only one class or are empty.
    synthetic_rows = [
        (*(0 for _ in COMPARISON_LEVELS), 1.0, 1),
        (*(len(levels) - 1 for levels in COMPARISON_LEVELS.values()), 0.0, 1),
    ]
    examples = examples.union(
        create_local_dataframe(silver.sparkSession, synthetic_rows, examples.schema)
    )
    training_df = materialize(examples).withColumn("features", _build_features())
    estimator = LogisticRegression(
        weightCol="count", regParam=0.001, maxIter=50, tol=1e-4
    )
    estimator.fit(training_df).save(model_path)


class Matcher:
    """Scores pairs with a saved model. Summing its weights directly is faster than building a vector per pair."""

    def __init__(self, model_path: str):
        model = LogisticRegressionModel.load(model_path)
        coefficients = iter(model.coefficients.toArray().tolist())
        self._weights = {
            field: [next(coefficients) for _ in levels]
            for field, levels in COMPARISON_LEVELS.items()
        }
        self._intercept = model.intercept

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add `match_probability` to rows with `left` and `right` matcher records."""
        log_odds = (
            sum(
                F.lit(self._weights[field])[level]
                for field, level in _compute_comparison_levels().items()
            )
            + self._intercept
        )
        probability = 1 / (1 + F.exp(-log_odds))
        return pairs.withColumn("match_probability", with_pushdown_barrier(probability))


@dataclass(frozen=True)
class BacktestResult:
    """The scored holdout reviews with their precision and recall. A metric is None if its denominator is zero."""

    scored: DataFrame
    precision: float | None
    recall: float | None


def run_backtest(
    reviews: DataFrame, silver: DataFrame, cutoff: datetime, model_path: str
) -> BacktestResult:
    """Train and save a matcher on the reviews before the cutoff, then score the rest with the saved model."""
    before_cutoff = F.col("reviewed_at") < timestamp_ntz_literal(cutoff)
    train_matcher(reviews.filter(before_cutoff), silver, model_path)
    holdout = Matcher(model_path).score(
        join_pair_records(
            reviews.filter(~before_cutoff), silver, build_matcher_record()
        )
    )
    scored = materialize(
        holdout.select(
            "review_id", "left_id", "right_id", "is_match", "match_probability"
        )
    )
    scored = scored.withColumn(
        "predicted_match", F.col("match_probability") >= MATCH_THRESHOLD
    )
    metrics = compute_confusion_counts(scored, ["predicted_match"]).first()
    return BacktestResult(
        scored.drop("is_match"), metrics.match_precision, metrics.match_recall
    )
