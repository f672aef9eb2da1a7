"""Runtime models: finite predictions, one per test row, and better than a constant."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from jobcast.config import Workload
from jobcast.operators import modelling

CFG = Workload()


def planted_frame(spark, n=600, seed=3):
    """Made-up rows whose runtime depends on the queue, the tool tag and the slot count."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        queue = rng.choice(["shortq", "mediumq", "longq"])
        tool = rng.choice(["alpha", "beta", "None"])
        slots = rng.choice([1, 2, 4, 8])
        base = {"shortq": 300, "mediumq": 3000, "longq": 20000}[queue] * (3 if tool == "alpha" else 1) * (1 + slots / 8)
        y = base * rng.uniform(0.8, 1.2)
        split = "test" if i % 5 == 0 else "train"
        rows.append(
            (f"u{i % 7}", "g", queue, tool, "eu-hpc01", None if i % 11 == 0 else "100001", "[a]", "R&D", "N5",
             "L6", "Concept", "MAG01", "[Gate]", 1024.0, slots, 10.0, None if i % 3 == 0 else y, y, split,
             f"{i:08d}", f"job{i}~u")
        )
    cols = (
        ", ".join(f"{c} string" for c in modelling.CATEGORICAL)
        + ", mem_req double, num_slots int, STDEV_runtime double, moving_average double, target_runtime double, "
        "split string, row_sha2 string, job_description string"
    )
    sets = spark.createDataFrame(rows, cols)
    frame = modelling.model_frame(sets, CFG)
    return frame.where("split = 'train'").cache(), frame.where("split = 'test'").cache()


@pytest.mark.parametrize("name", ["unified", "shortq", "mediumq", "batchq"])
def test_model_beats_constant_on_planted_signal(spark, name, tmp_path):
    train, test = planted_frame(spark)
    spec = modelling.model_specs(CFG)[name]
    spec = modelling.ModelSpec(spec.name, spec.segment, spec.log_target, spec.encoder, spec.learner,
                               {**spec.params, **({"maxIter": 15} if spec.learner == "gbt" else {})})
    tr, te = modelling.segment_rows(train, spec), modelling.segment_rows(test, spec)
    fitted = modelling.fit_model(tr, spec)
    scored = fitted.predict(te)
    fitted.save(str(tmp_path / name))
    loaded = modelling.FittedModel.load(spark, str(tmp_path / name)).predict(te)
    by_row = [{r._row_sha2: r.prediction for r in df.collect()} for df in (scored, loaded)]
    assert by_row[0] == by_row[1]
    preds = scored.select("prediction").collect()
    assert len(preds) == te.count()
    assert all(p.prediction is not None and math.isfinite(p.prediction) for p in preds)
    mean = tr.agg(F.avg("target_runtime")).first()[0]
    model_mae = modelling.regression_metrics(scored).first().mae
    constant_mae = modelling.regression_metrics(te.withColumn("prediction", F.lit(mean))).first().mae
    assert model_mae < constant_mae
