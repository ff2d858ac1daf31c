"""Model jobs over the sf0.001 tables with the default settings.

One model is fitted and stored; the other jobs load it. Results are checked
against brute-force recomputation in NumPy and pandas from the same tables.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortrec.config import DEFAULT
from cohortrec.plans import evaluation, modeling


@pytest.fixture(scope="module")
def stored(spark, smoke_dir):
    items = modeling.svdpp_fit(spark, smoke_dir)
    return modeling.fit_or_load(spark, smoke_dir), items


def test_fit_stores_the_item_rows_it_returns(spark, smoke_dir, stored):
    model, items = stored
    assert items.columns == ["item_id", "bias", "q", "y"]
    assert sorted(items.collect()) == sorted(model.items.select("item_id", "bias", "q", "y").collect())
    assert all(len(r["q"]) == DEFAULT.factors and len(r["y"]) == DEFAULT.factors for r in items.collect())
    saved = modeling.model_save_load(spark, smoke_dir)
    assert sorted(saved.collect()) == sorted(model.items.collect())


def test_cohort_recommendations_against_pandas_ranking(spark, smoke_dir, stored):
    model, _ = stored
    got = modeling.cohort_recommendations(spark, smoke_dir).toPandas()
    candidates = evaluation.cohort_candidates(spark, smoke_dir).toPandas()
    bias = model.items.select("item_id", "bias").toPandas()
    m = model.meta
    scored = candidates.merge(bias, on="item_id", how="left").fillna({"bias": 0.0})
    scored["score"] = np.clip(m["mu"] + scored.bias, m["min_rating"], m["max_rating"]).round(6)
    scored = scored.sort_values(["business_segment", "city_name", "score", "item_id"], ascending=[True, True, False, True])
    scored["rank"] = scored.groupby(["business_segment", "city_name"]).cumcount() + 1
    want = scored[scored["rank"] <= DEFAULT.k]
    key = ["business_segment", "city_name", "rank"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    assert (got.item_id.to_numpy() == want.item_id.to_numpy()).all()
    assert np.allclose(got.score.to_numpy(), want.score.to_numpy())
    assert (got.item_id != 0).all()


def test_holdout_report_rates_follow_from_its_lists(spark, smoke_dir, stored):
    report = modeling.holdout_report(spark, smoke_dir).toPandas()
    baseline = evaluation.holdout_report_baseline(spark, smoke_dir).toPandas()
    key = ["user_id", "business_segment", "city_name"]
    assert sorted(map(tuple, report[key].to_numpy())) == sorted(map(tuple, baseline[key].to_numpy()))
    for row in report.itertuples():
        basket = set(row.unique_item_ids)
        listed = set(row.recommended_items)
        rate = len(basket & listed) / len(basket) if basket else 0.0
        assert row.hit_rate == pytest.approx(rate, abs=1e-12)
        similar = set(row.similar_items)
        rate = len(similar & listed) / len(similar) if similar else 0.0
        assert row.hit_rate_similar_items == pytest.approx(rate, abs=1e-12)
        assert len(row.recommended_items) <= DEFAULT.k
