"""Product classifier: hold-out accuracy gate and one prediction per unmapped description."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import classifier
from tessera.plans.mappings import Mappings
from tessera.sources.tables import TableSource


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_holdout_accuracy_and_targets(spark, request, which):
    base = request.getfixturevalue(which)
    source = TableSource(spark, base)
    maps = Mappings.from_source(source)
    labels = classifier.training_labels(maps)
    counts = [r["count"] for r in labels.groupBy("label").count().collect()]
    majority = max(counts) / sum(counts)
    assert classifier.holdout_accuracy(labels) >= min(0.9, majority + 0.2)

    preds = classifier.unmapped_product_classifier(spark, base)
    targets = classifier.unmapped_targets(source["premium_report"], labels)
    assert sorted(r[0] for r in preds.select("ProductKey").collect()) == sorted(r[0] for r in targets.collect())
    known = {r[0] for r in labels.select("label").distinct().collect()}
    assert preds.filter(~F.col("PredictedGlobs").isin(*known)).count() == 0
    assert preds.filter((F.col("Confidence") < 0) | (F.col("Confidence") > 1)).count() == 0
