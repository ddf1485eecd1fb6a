"""Record each model's evaluation metrics on held-out data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from skyledger.schemas import MODEL_SCORES
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def record_scores(model_name: str, scores: DataFrame, output_dir: str | None) -> None:
    """Unpivot a single-row DataFrame of metrics, append it to the ``model_scores`` table and log it."""
    warehouse = Warehouse(scores.sparkSession, output_dir)
    unpivoted = scores.unpivot(
        [], [col(name).cast("double") for name in scores.columns], "metric", "value"
    )
    with warehouse.run(model_name) as run_id:
        metric_exprs = {
            name: F.max(when(col("metric") == name, col("value")))
            for name in scores.columns
        }
        warehouse[MODEL_SCORES].append(
            unpivoted.withColumn("run", lit(run_id)), run_id, metrics=metric_exprs
        )
    log.info("%s: %s", run_id, warehouse[MODEL_SCORES].metrics_of(run_id))
