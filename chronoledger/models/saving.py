"""Persist fitted models alongside their output tables."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from typing import TypeVar

from pyspark.ml import Model
from pyspark.sql import SparkSession

from chronoledger.sources.scratch import scratch_folder

Fitted = TypeVar("Fitted", bound=Model)


def save_and_reload(
    spark: SparkSession, model: Fitted, output_dir: str | None
) -> Fitted:
    """Save a model to a new directory under ``OUTPUT/models`` and return the reloaded model.

    Scoring with the reloaded model guarantees that the results match the saved artifact.
    """
    model_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    path = f"{output_dir or scratch_folder(spark)}/models/{model_id}"
    model.save(path)
    return type(model).load(path)
