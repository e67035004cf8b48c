"""Model selection jobs that train and compare multiple models."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logitloom.functions.times import utc_day
from logitloom.jobs.common import DEFAULT_FTRL, SPARSE_ADADELTA, resolve_output_dir
from logitloom.operators import selection
from logitloom.operators.crosses import search_crosses
from logitloom.operators.evaluation import compare_models
from logitloom.operators.examples import filter_scorable
from logitloom.operators.models import stack_weights
from logitloom.operators.scoring import score
from logitloom.operators.training import fit
from logitloom.operators.warehouse import CLICK_FIELDS
from logitloom.optimizers import Adadelta, Ftrl, Optimizer
from logitloom.plans.sizing import create_report_df, walk
from logitloom.settings import InvalidSettings
from logitloom.sources.tables import read_table
from logitloom.sources.versions import VersionedTable

log = logging.getLogger(__name__)

EARLY_STOP_FTRL = Ftrl(alpha=1.0, rounds=30)
CHALLENGER_FTRL = Ftrl(alpha=1.0, rounds=10)

# Starting from the defaults, scale FTRL's learning rate up and Adadelta's L2 penalty down by these factors.
# ``rounds`` is the maximum number of iterations that tuning tries.
_LOOSENING = (1, 4, 16)
TUNING_CANDIDATES = (
    *(Ftrl(alpha=Ftrl.alpha * factor, rounds=8) for factor in _LOOSENING),
    *(Adadelta(l2=Adadelta.l2 / factor, rounds=8) for factor in _LOOSENING),
)


def ftrl_settings_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model for each valid FTRL row in the settings table and compare model size and holdout loss.

    Logs validation errors for invalid rows and publishes the best model to the versioned table ``model``.
    """
    return _run_settings_sweep(spark, data_dir, output_dir, Ftrl)


def adadelta_settings_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model for each valid Adadelta row in the settings table and compare model size and holdout loss.

    Logs validation errors for invalid rows and publishes the best model to the versioned table ``model``.
    """
    return _run_settings_sweep(spark, data_dir, output_dir, Adadelta)


def ftrl_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    optimizer: Ftrl = DEFAULT_FTRL,
    folds: int = 5,
) -> DataFrame:
    """Run k-fold cross-validation for FTRL, keeping duplicates of a row in the same fold."""
    results = selection.cross_validate(
        read_table(spark, data_dir, "examples"), optimizer, F.col("row_id"), folds
    )
    return create_report_df(
        spark,
        results,
        "fold int, test_rows bigint, features_kept bigint, test_loss double",
    )


def optimizer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train FTRL and Adadelta on the same examples and compare model size and holdout loss per iteration."""
    examples, holdout = _read_train_and_holdout(spark, data_dir)
    trials = selection.sweep_candidates(
        examples, holdout, [DEFAULT_FTRL, SPARSE_ADADELTA], every_iteration=True
    )
    rows = [
        (trial.optimizer.name, trial.iteration, trial.features_kept, trial.holdout_loss)
        for trial in trials
    ]
    return create_report_df(
        spark,
        rows,
        "optimizer string, iteration int, features_kept bigint, holdout_loss double",
    )


def ftrl_fit_early_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    optimizer: Ftrl = EARLY_STOP_FTRL,
    min_gain: float = 0.002,
) -> DataFrame:
    """Train FTRL with early stopping on holdout loss, so the iteration count need not be chosen in advance.

    Publishes the model from the best iteration to the versioned table ``model``.
    """
    trials = selection.train_with_early_stopping(
        *_read_train_and_holdout(spark, data_dir), optimizer, min_gain
    )
    _publish_trial(
        selection.best_trial(trials) or trials[-1],
        resolve_output_dir(spark, output_dir),
    )
    rows = [
        (trial.iteration, trial.features_kept, trial.holdout_loss) for trial in trials
    ]
    return create_report_df(
        spark, rows, "iteration int, features_kept bigint, holdout_loss double"
    )


def ftrl_daily_backtest(
    spark: SparkSession, data_dir: str, *, alpha: float = 0.5
) -> DataFrame:
    """Backtest daily retraining: score each event day with the model trained on prior days, then train on that day."""
    progress_by_day = selection.backtest(
        read_table(spark, data_dir, "examples"),
        Ftrl(alpha=alpha),
        utc_day(F.col("event_time")),
    )
    rows = [
        (day, progress.examples, progress.mean_loss, progress.features_kept)
        for day, progress in progress_by_day.items()
    ]
    return create_report_df(
        spark,
        rows,
        "event_day date, row_count bigint, mean_loss double, features_kept bigint",
    )


def field_cross_search(
    spark: SparkSession, data_dir: str, *, optimizer: Ftrl = DEFAULT_FTRL
) -> DataFrame:
    """Search for useful feature crosses by training each field pair's cross on top of the FTRL model."""
    model = read_table(spark, data_dir, "ftrl_state")
    results = search_crosses(
        *_read_train_and_holdout(spark, data_dir), model, optimizer, len(CLICK_FIELDS)
    )
    schema = "field_a int, field_b int, crosses_kept bigint, holdout_loss double, base_loss double"
    return create_report_df(spark, results, schema)


def model_promotion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    optimizer: Ftrl = CHALLENGER_FTRL,
) -> DataFrame:
    """Train a challenger and promote it only if its holdout loss is lower than the current champion's.

    Saves the champion to the versioned table ``rollback``, then publishes the winner's full state to ``serving``.
    """
    examples, holdout = _read_train_and_holdout(spark, data_dir)
    current_model = read_table(spark, data_dir, "ftrl_state")
    retrained = fit(examples, optimizer)
    models = {"champion": current_model, "challenger": retrained.model}
    champion, challenger = compare_models(holdout, stack_weights(models), list(models))
    promoted = (
        challenger.mean_loss is not None and challenger.mean_loss < champion.mean_loss
    )

    output_root = resolve_output_dir(spark, output_dir)
    VersionedTable(spark, f"{output_root}/rollback").publish(
        current_model, {"model": "champion"}
    )
    serving = VersionedTable(spark, f"{output_root}/serving")
    if promoted:
        serving.publish(
            retrained.model, {"model": "challenger", **retrained.describe()}
        )
    else:
        serving.publish(current_model, {"model": "champion"})
    rows = [
        ("champion", *champion, not promoted),
        ("challenger", *challenger, promoted),
    ]
    return create_report_df(
        spark,
        rows,
        "model string, feature_count bigint, holdout_loss double, published boolean",
    )


def tuned_model_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    candidates: Sequence[Optimizer] = TUNING_CANDIDATES,
) -> DataFrame:
    """Tune the optimizer, settings and iteration count on the example log only, then score holdout examples.

    Uses an 80/20 train/validation split by row ID and evaluates candidates after each iteration. The best
    candidate is refit on all rows and published with its settings to the versioned table ``model``.
    """
    examples, holdout = _read_train_and_holdout(spark, data_dir)
    trained = selection.tune(
        examples, candidates, validates=F.pmod(F.xxhash64("row_id"), F.lit(5)) == 0
    )
    log.info("chose %s", trained.optimizer)
    VersionedTable(spark, f"{resolve_output_dir(spark, output_dir)}/model").publish(
        trained.model, trained.describe()
    )
    scored = score(filter_scorable(holdout).select("row_id", "features"), trained.state)
    return scored.select("row_id", "probability").dropDuplicates(["row_id"])


def _read_train_and_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "examples"), read_table(
        spark, data_dir, "holdout_examples"
    )


def _run_settings_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None, kind: type[Optimizer]
) -> DataFrame:
    settings = read_table(spark, data_dir, "train_settings").filter(
        F.col("optimizer") == kind.name
    )
    candidates, rows = {}, []
    for setting in walk(settings, "setting_id"):
        try:
            candidates[setting.setting_id] = kind.from_settings(setting.asDict())
        except InvalidSettings as error:
            log.warning("setting %d is invalid: %s", setting.setting_id, error)
            rows.append((setting.setting_id, False, None, None))

    trials = (
        selection.sweep_candidates(
            *_read_train_and_holdout(spark, data_dir), list(candidates.values())
        )
        if candidates
        else []
    )
    setting_ids = list(candidates)
    rows += [
        (setting_ids[trial.candidate], True, trial.features_kept, trial.holdout_loss)
        for trial in trials
    ]
    if best := selection.best_trial(trials):
        _publish_trial(best, resolve_output_dir(spark, output_dir))
    schema = (
        "setting_id bigint, valid boolean, features_kept bigint, holdout_loss double"
    )
    return create_report_df(spark, sorted(rows), schema)


def _publish_trial(trial: selection.Trial, output_root: str) -> None:
    metadata = {**trial.optimizer.describe(), "holdout_loss": trial.holdout_loss}
    VersionedTable(trial.model.sparkSession, f"{output_root}/model").publish(
        trial.model, metadata
    )
