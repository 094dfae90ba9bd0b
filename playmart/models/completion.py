"""Predict the probability that a play is completed.

User, item, artist and source are target-encoded as smoothed completion rates, then combined with the item's
duration in a logistic regression. The encodings are stored as tables, so the model scales to any number of
users and items.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, lit, log, pmod, xxhash64

from playmart.folders import Folder
from playmart.models.logistic import fit_and_save, predict_probability
from playmart.session import run_concurrently

_TARGET_ENCODED_COLUMNS = ("user_id", "content_id", "artist_id", "source")
_FEATURES = [*(f"{key}_effect" for key in _TARGET_ENCODED_COLUMNS), "log_length"]
# Smoothing strength, in pseudo-plays at the global rate. Unseen users and items fall back to this prior.
_PRIOR_PLAYS = 8
MAX_TRAINING_ROWS = 10_000_000


def train_completion_model(
    plays: DataFrame, folder: Folder, max_training_rows: int = MAX_TRAINING_ROWS
) -> None:
    """Train and save the model. `plays` must include each item's `artist_id` and `duration_seconds`.

    Target encodings use all plays. The regression has few coefficients, so it is fitted on the exact features
    of at most roughly `max_training_rows` plays, sampled by a hash of `event_id`.
    """

    def write_encoding(key: str) -> None:
        encoding = plays.groupBy(key).agg(
            count("*").alias("plays"), count_if("completed").alias("completions")
        )
        encoding.write.parquet((folder / key).path)

    run_concurrently(
        folder.spark, *(partial(write_encoding, key) for key in _TARGET_ENCODED_COLUMNS)
    )
    (n_plays,) = (
        folder.spark.read.parquet((folder / "source").path)
        .selectExpr("coalesce(sum(plays), 1)")
        .first()
    )
    sample = plays.filter(pmod(xxhash64("event_id"), lit(n_plays)) < max_training_rows)
    examples = _with_features(sample, folder, leave_out_own=True).selectExpr(
        "*", "completed AS label", "1 AS weight"
    )
    fit_and_save(examples, _FEATURES, folder / "regression")


def score_completion(plays: DataFrame, folder: Folder) -> DataFrame:
    """Add the saved model's predicted `probability`, without using a play's own listening time or outcome."""
    probability = predict_probability(_FEATURES, folder / "regression").alias(
        "probability"
    )
    return _with_features(plays, folder, leave_out_own=False).select(
        *plays.columns, probability
    )


def _with_features(plays: DataFrame, folder: Folder, leave_out_own: bool) -> DataFrame:
    """Add the feature columns. Each effect is the log odds ratio of a smoothed rate to the global rate.

    Training uses leave-one-out encoding; otherwise target leakage would make the model overfit rare keys.
    """
    encodings = {
        key: folder.spark.read.parquet((folder / key).path)
        for key in _TARGET_ENCODED_COLUMNS
    }
    (global_rate,) = (
        encodings["source"]
        .selectExpr("coalesce((sum(completions) + 1) / (sum(plays) + 2), 0.5D)")
        .first()
    )
    own_positive, own_negative = (
        ("int(completed)", "int(NOT completed)") if leave_out_own else ("0", "0")
    )
    positives = (
        expr(f"coalesce(completions - {own_positive}, 0)") / global_rate + _PRIOR_PLAYS
    )
    negatives = (
        expr(f"coalesce(plays - completions - {own_negative}, 0)") / (1 - global_rate)
        + _PRIOR_PLAYS
    )
    for key, table in encodings.items():
        plays = plays.join(table, key, "left").select(
            *plays.columns, log(positives / negatives).alias(f"{key}_effect")
        )
    return plays.withColumn("log_length", expr("ln(greatest(duration_seconds, 1))"))
