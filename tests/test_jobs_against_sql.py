"""Tests that every batch job expressible in SQL matches its reference query run in DuckDB."""

import pytest

from emberfit.plans import (
    checkpoints,
    checkpoints_sql,
    classifier_scoring,
    classifier_scoring_sql,
    examples,
    examples_sql,
    images,
    images_sql,
    line_scoring,
    line_scoring_sql,
    parameters,
    parameters_sql,
    runs,
    runs_sql,
)
from tests.comparing import assert_matches_sql

STATEMENTS = {
    line_scoring.linear_predict: line_scoring_sql.PREDICTIONS,
    line_scoring.mse_loss: line_scoring_sql.DATASET_LOSSES,
    line_scoring.linear_gradient: line_scoring_sql.DATASET_GRADIENTS,
    line_scoring.checkpoint_loss_curve: line_scoring_sql.CHECKPOINT_LOSSES,
    line_scoring.least_squares_gap: line_scoring_sql.LEAST_SQUARES_GAPS,
    line_scoring.rate_headroom: line_scoring_sql.RATE_LIMITS,
    line_scoring.merge_checkpoints: line_scoring_sql.CURRENT_MODELS,
    examples.validate_examples: examples_sql.STATUS_COUNTS,
    examples.feed_health: examples_sql.FEED_HEALTH,
    examples.affine_label: examples_sql.AFFINE_TARGETS,
    examples.shard_rows: examples_sql.SHARD_RANGES,
    examples.sequential_batches: examples_sql.BATCH_SLOTS,
    examples.full_batches: examples_sql.FULL_BATCH_ROWS,
    examples.pack_columns: examples_sql.PACKED_BATCHES,
    examples.stop_at_step: examples_sql.STEP_SCHEDULE,
    images.validate_images: images_sql.IMAGE_STATUSES,
    images.image_features: images_sql.SCALED_PIXELS,
    images.one_hot: images_sql.ONE_HOT_TARGETS,
    images.holdout_split: images_sql.SPLIT_POSITIONS,
    classifier_scoring.dense_layer: classifier_scoring_sql.FIRST_LAYER,
    classifier_scoring.relu: classifier_scoring_sql.RECTIFIED_VECTORS,
    classifier_scoring.softmax: classifier_scoring_sql.SOFTMAX_VECTORS,
    classifier_scoring.mlp_predict: classifier_scoring_sql.PREDICTIONS,
    classifier_scoring.clipped_log_loss: classifier_scoring_sql.IMAGE_LOSSES,
    classifier_scoring.cross_entropy: classifier_scoring_sql.WRITER_LOSSES,
    classifier_scoring.digit_confusion: classifier_scoring_sql.CONFUSION_MATRIX,
    classifier_scoring.hardest_images: classifier_scoring_sql.TOP_MISCLASSIFICATIONS,
    classifier_scoring.validation_curve: classifier_scoring_sql.SNAPSHOT_SCORES,
    classifier_scoring.hidden_unit_activity: classifier_scoring_sql.UNIT_ACTIVITY,
    checkpoints.store_checkpoints: checkpoints_sql.STORED_CHECKPOINTS,
    parameters.save_model: parameters_sql.LATEST_SNAPSHOT,
    parameters.push_health: parameters_sql.WORKER_GRADIENTS,
    parameters.apply_gradients: parameters_sql.UPDATED_PARAMETERS,
    runs.training_log: runs_sql.LOG_MESSAGES,
    runs.classifier_log: runs_sql.CLASSIFIER_LOG_LINES,
    runs.parse_training_logs: runs_sql.PARSED_STEPS,
    runs.number_steps: runs_sql.STEP_NUMBERS,
    runs.loss_summary: runs_sql.COST_SERIES,
    runs.run_stats: runs_sql.WORKER_SPEEDS,
    runs.run_outcomes: runs_sql.RUN_OUTCOMES,
    runs.run_attempts: runs_sql.RUN_ATTEMPTS,
    runs.update_staleness: runs_sql.STALENESS_SHARES,
    runs.slow_workers: runs_sql.WORKER_SLOWDOWNS,
    runs.steps_to_converge: runs_sql.CONVERGENCE,
    runs.classifier_run_ranking: runs_sql.RUN_RANKING,
    runs.classifier_throughput: runs_sql.RUN_THROUGHPUT,
}


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, STATEMENTS[job])
