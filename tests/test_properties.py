"""Train-only fitting and window boundaries."""

from datetime import timedelta

from pyspark.sql import functions as F

from riskflow.operators import cohort as C
from riskflow.operators import features as X
from riskflow.operators import preprocess as PP
from riskflow.plans.splits import matrix_with_split
from riskflow.sources.tables import Tables
from tests.conftest import data_dir


def test_changing_non_train_rows_changes_no_fitted_statistic(spark):
    fm = matrix_with_split(spark, data_dir("sf0.01"))
    numeric = [c for c, t in fm.dtypes if t in ("double", "int", "bigint") and c not in ("stay_id", "label", "position")]
    shifted = fm.select(*[
        (F.when(F.col("split") != "train", F.col(c) * 10 + 3).otherwise(F.col(c))).cast(t).alias(c)
        if c in numeric else F.col(c) for c, t in fm.dtypes])
    a = PP.fit(fm, F.col("split") == "train")
    b = PP.fit(shifted, F.col("split") == "train")
    assert a.to_json() == b.to_json()


def test_events_after_the_observation_window_change_no_feature(spark):
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    cohort = C.build_cohort(t.icustays, t.patients, t.admissions)
    ce = t.chartevents
    # Made-up late readings one second after each stay's observation window.
    late = cohort.select("stay_id", (F.col("obs_end") + F.expr("INTERVAL 1 SECOND")).alias("charttime"),
                         F.lit(220045).cast("long").alias("itemid"), F.lit(999.0).alias("valuenum"))
    extra = late.select(*[F.lit(None).cast(dt).alias(c) if c not in late.columns else F.col(c).cast(dt)
                          for c, dt in ce.dtypes])
    before = X.vital_features(ce, cohort).orderBy("stay_id").collect()
    after = X.vital_features(ce.unionByName(extra), cohort).orderBy("stay_id").collect()
    assert len(before) == len(after)
    for r, s in zip(before, after):
        for k in r.asDict():
            a, b = r[k], s[k]
            # Sums may be added in another order once the inputs are partitioned differently.
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(a)), (k, a, b)
    assert timedelta(hours=24) == cohort.select((F.col("obs_end") - F.col("intime")).alias("d")).first()["d"]
