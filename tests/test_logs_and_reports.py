"""Tests for exact text log formatting, log parsing round trips and approximate quantile reports."""

import numpy as np
import pyarrow as pa

from emberfit.functions.text import format_six_decimals
from emberfit.plans import examples_sql, line_scoring, runs, runs_sql
from emberfit.sources.text_logs import parse_steps
from tests.comparing import (
    assert_matches_sql,
    assert_quantiles_close,
    assert_same_rows,
    collect_rows,
    query_rows,
    read_text_lines,
)


def test_float_formatting_matches_python_at_all_magnitudes(spark):
    rng = np.random.default_rng(0)
    random_floats = rng.integers(0, 2**32, 20_000, dtype=np.uint32).view(np.float32)
    rounding_ties = np.arange(-255, 256, dtype=np.float32) / 128
    edge_cases = np.float32(
        [-0.0, 1e12, 9.999999e11, np.finfo(np.float32).max, np.inf, -np.inf]
    )
    values = np.concatenate([random_floats, rounding_ties, edge_cases])
    formatted_df = spark.createDataFrame(pa.table({"value": values})).select(
        format_six_decimals("value")
    )
    assert collect_rows(formatted_df) == [(f"{value:f}",) for value in values.tolist()]


def test_training_log_is_ordered_and_round_trips(spark, awkward_dir, output_dir):
    runs.training_log(spark, awkward_dir, output_dir)
    records = query_rows(
        awkward_dir,
        f"""SELECT DISTINCT run_id, worker, ts, stamp, message, global_step, weight, bias, loss
            FROM ({runs_sql.LOG_MESSAGES}) JOIN step_trace USING (run_id, worker, ts) ORDER BY ALL""",
    )
    lines = read_text_lines(f"{output_dir}/log")
    assert lines == [
        f"{timestamp} run-{run} INFO {message}"
        for run, _, _, timestamp, message, *_ in records
    ]

    parsed_df = parse_steps(
        spark.createDataFrame(enumerate(lines), "line_no bigint, line string")
    )
    expected = [
        (n, record[2].replace(microsecond=0), *record[5:])
        for n, record in enumerate(records)
    ]
    assert_same_rows(
        parsed_df.select("line_no", "ts", "global_step", "weight", "bias", "loss"),
        expected,
        6e-7,
    )


def test_classifier_logs_are_written_in_order(spark, awkward_dir, output_dir):
    lines = sorted(collect_rows(runs.classifier_log(spark, awkward_dir, output_dir)))
    assert lines and read_text_lines(f"{output_dir}/log") == [
        line for *_, line in lines
    ]


def test_unmatched_lines_are_preserved_verbatim(spark, awkward_dir, output_dir):
    runs.parse_training_logs(spark, awkward_dir, output_dir)
    assert_matches_sql(
        spark.read.parquet(f"{output_dir}/lines/table=unmatched").select(
            "run_id", "worker", "line_no", "line"
        ),
        awkward_dir,
        f"SELECT DISTINCT * FROM log_lines ANTI JOIN ({runs_sql.PARSED_STEPS}) USING (run_id, worker, line_no)",
    )


def test_residual_quantiles(spark, data_dir):
    residuals = query_rows(
        data_dir,
        f"""WITH {examples_sql.USABLE_CTE}
            SELECT dataset_id, list_sort(list(abs(0.68 * x::DOUBLE + 1.2 - y))) FROM usable GROUP BY dataset_id""",
    )
    assert_quantiles_close(
        line_scoring.residual_quantiles(spark, data_dir),
        {row[:-1]: row[-1] for row in residuals},
    )


def test_step_time_quantiles(spark, data_dir):
    step_times = query_rows(
        data_dir,
        f"""WITH {runs_sql.GAPS_CTE}
            SELECT kind, workers, list_sort(list(gap)) FROM gaps JOIN train_runs USING (run_id) GROUP BY 1, 2""",
    )
    assert_quantiles_close(
        runs.step_time_quantiles(spark, data_dir),
        {row[:-1]: row[-1] for row in step_times},
    )
