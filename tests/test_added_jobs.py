"""Jobs over whole tables checked against brute-force Python recomputation."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from cohortrec.functions import replies
from cohortrec.operators import similarity as sm
from cohortrec.plans import evaluation, extraction, modeling


def _outcome(status, body):
    """Brute-force reading of one stored reply."""
    if status != 200:
        return "failed"
    try:
        field = json.loads(body).get("recommendedItems") if body is not None else None
    except (ValueError, AttributeError):
        field = None
    text = field.strip() if isinstance(field, str) else None
    if text is None or not (text.startswith("[") and text.endswith("]")):
        return "malformed"
    items = [p.strip().strip("'\"").strip() for p in text[1:-1].split(",")]
    return "ok" if any(p.lstrip("+-").isdigit() for p in items if p) else "empty"


def test_reply_failures_match_brute_force(spark):
    # Made-up service replies for the test, including broken ones.
    day1 = datetime(2024, 3, 1, 23, 59, tzinfo=timezone.utc)
    day2 = datetime(2024, 3, 2, 0, 1, tzinfo=timezone.utc)
    rows = [
        (1, 10, 200, '{"recommendedItems": "[1, 2]"}', day1),
        (1, 11, 200, '{"recommendedItems": "[\'3\', \'4\']"}', day1),
        (2, 10, 200, '{"recommendedItems": "[]"}', day1),
        (2, 11, 200, '{"recommendedItems": "[\'a\', \'b\']"}', day1),
        (3, 10, 200, '{"recommendedItems": "[1, 2', day1),
        (3, 11, 200, None, day2),
        (3, 12, 200, '{"recommendedItems": [1, 2]}', day2),
        (4, 10, 500, '{"recommendedItems": "[1]"}', day2),
        (4, 11, 429, None, day2),
        (4, 12, 200, '{"recommendedItems": "[5]"}', day2),
        (4, 12, 200, '{"recommendedItems": "[5]"}', day2),
    ]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, status int, body string, fetched_at timestamp")
    got = {(r["fetch_day"], r["status"]): r for r in sm.reply_failures(df).collect()}
    expected = {}
    for _, _, status, body, at in rows:
        key = (at.date(), status)
        counts = expected.setdefault(key, {"replies": 0, "failed": 0, "empty": 0, "malformed": 0})
        counts["replies"] += 1
        outcome = _outcome(status, body)
        if outcome != "ok":
            counts[outcome] += 1
    assert set(got) == set(expected)
    for key, counts in expected.items():
        row = got[key]
        for name, value in counts.items():
            assert row[name] == value, (key, name)
        assert abs(row["failed_share"] - counts["failed"] / counts["replies"]) < 1e-12
    outcomes = df.select(replies.reply_outcome(F.col("status"), F.col("body")).alias("o")).collect()
    assert [r["o"] for r in outcomes] == [_outcome(s, b) for _, _, s, b, _ in rows]


def test_reply_outcome_agrees_with_parsed_items(spark, smoke_dir):
    from cohortrec.sources.tables import load_sources

    responses = load_sources(spark, smoke_dir).similarity_responses
    rows = responses.select(
        replies.reply_outcome(F.col("status"), F.col("body")).alias("o"),
        F.size(replies.reply_items(F.col("status"), F.col("body"))).alias("n"),
    ).collect()
    assert all((r["o"] == "ok") == (r["n"] > 0) for r in rows)


def test_filter_cohort_keeps_rows_of_needed_cohorts(spark, smoke_dir):
    got = evaluation.filter_cohort(spark, smoke_dir).collect()
    ratings = extraction.ratings_table(spark, smoke_dir).collect()
    cohorts = {(r["business_segment"], r["city_name"])
               for r in evaluation.distinct_cohorts(spark, smoke_dir).collect()}
    want = sorted(tuple(r) for r in ratings if (r["business_segment"], r["city_name"]) in cohorts)
    assert sorted(tuple(r) for r in got) == want


def test_sort_interactions_orders_whole_log(spark, smoke_dir):
    got = [tuple(r) for r in extraction.sort_interactions(spark, smoke_dir).collect()]
    assert all((-a[0], a[2]) <= (-b[0], b[2]) for a, b in zip(got, got[1:]))
    raw = extraction.union_interactions(spark, smoke_dir).select("user_id", "item_id", "event_epoch", "event_type")
    assert sorted(got) == sorted(tuple(r) for r in raw.collect())


def test_report_preview_is_head_of_sorted_report(spark, smoke_dir):
    preview = [tuple(r) for r in evaluation.report_preview(spark, smoke_dir).collect()]
    full = sorted((tuple(r) for r in evaluation.baseline_report(spark, smoke_dir).collect()),
                  key=lambda r: (r[0], r[1], r[2]))
    assert preview == full[:5]


def test_model_summary_lists_both_rankings(spark, smoke_dir):
    rows = {r["ranking"]: r for r in modeling.hit_rate_summary_model(spark, smoke_dir).collect()}
    assert set(rows) == {"model", "baseline"}
    assert rows["model"]["rows"] == rows["baseline"]["rows"]


def test_predict_falls_back_for_unknown_ids(spark, smoke_dir):
    model = modeling.fit_or_load(spark, smoke_dir)
    m = model.meta
    known_user = model.users.select("user_id").first()[0]
    known_item, item_bias = model.items.select("item_id", "bias").first()
    pairs = spark.createDataFrame(
        [(known_user, -1), (-1, known_item), (-1, -2)], "user_id bigint, item_id bigint"
    )
    got = {(r["user_id"], r["item_id"]): r["estimate"] for r in modeling.sv.predict(model, pairs).collect()}
    user_bias = model.users.where(F.col("user_id") == known_user).first()["bias"]

    def clip(x):
        return min(max(x, m["min_rating"]), m["max_rating"])

    assert abs(got[(known_user, -1)] - clip(m["mu"] + user_bias)) < 1e-9
    assert abs(got[(-1, known_item)] - clip(m["mu"] + item_bias)) < 1e-9
    assert abs(got[(-1, -2)] - clip(m["mu"])) < 1e-9
    rows = modeling.svdpp_predict(spark, smoke_dir).collect()
    assert all(m["min_rating"] <= r["estimate"] <= m["max_rating"] for r in rows)


def test_sql_source_equals_dataframe_job(spark, smoke_dir):
    got = evaluation.sql_source(spark, smoke_dir)
    assert got.columns == ["user_id", "business_segment", "city_name", "order_id", "item_id"]
    want = evaluation.holdout_order_lines(spark, smoke_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    counted = evaluation.sql_source(spark, smoke_dir, "SELECT count(*) AS n FROM holdout_users").collect()
    assert counted[0]["n"] == _row_count(spark, smoke_dir, "holdout_users")


def _row_count(spark, base, name):
    from cohortrec.sources.tables import read_table

    return read_table(spark, base, name).count()
