"""Jobs that split ratings, fit the rating models and use them."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrec.config import DEFAULT, JobConfig
from cohortrec.operators import evaluate as ev
from cohortrec.operators import recommend as rc
from cohortrec.operators import svdpp as sv
from cohortrec.operators.ratings import rating_triples
from cohortrec.plans.evaluation import baseline_report, neighbours_of_baskets, report_path, stored_baskets
from cohortrec.plans.extraction import ratings_table
from cohortrec.plans.workspace import job_path, write_run_table
from cohortrec.schemas import COHORT_KEYS
from cohortrec.sources import model_store as ms
from cohortrec.sources.report_csv import write_report_csv


def _config_key(config: JobConfig) -> str:
    return hashlib.sha1(repr(config).encode("utf-8")).hexdigest()[:12]


def rating_scale(ratings: DataFrame, rating_col: str = "rating") -> tuple[float, float]:
    row = ratings.agg(F.min(rating_col), F.max(rating_col)).first()
    if row[0] is None:
        raise ValueError("no ratings")
    return float(row[0]), float(row[1])


def split_triples(spark: SparkSession, base: str, config: JobConfig = DEFAULT):
    ratings = ratings_table(spark, base, config)
    split = sv.train_test_split(rating_triples(ratings, config.rating_column), config.test_fraction, config.seed)
    return ratings, split


def train_test_split(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    return split_triples(spark, base, config)[1]


def bias_baseline_fit(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Bias-only model over all rating triples, as (kind, id, bias) rows."""
    triples = rating_triples(ratings_table(spark, base, config), config.rating_column)
    return sv.bias_table(sv.fit_biases(triples, config))


def fit(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> sv.SvdppModel:
    ratings, split = split_triples(spark, base, config)
    train = split.where(~F.col("is_test")).select("user_id", "item_id", "rating")
    return sv.fit_svdpp(train, rating_scale(ratings, config.rating_column), config)


def model_location(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> str:
    """Where the model of these settings is stored; how held-out baskets are labelled is
    no matter of the model."""
    return job_path(spark, "model", base, _config_key(config.replace(alias_holdout=True)))


def fit_or_load(
    spark: SparkSession, base: str, config: JobConfig = DEFAULT, location: str | None = None, retrain: bool = False
) -> sv.SvdppModel:
    """The stored model when complete and not forced to retrain; else fit, store and reload it."""
    location = location or model_location(spark, base, config)
    if not retrain and ms.is_complete(spark, location):
        return ms.load_model(spark, location)
    ms.save_model(fit(spark, base, config), location)
    return ms.load_model(spark, location)


def _meta_frame(spark: SparkSession, model: sv.SvdppModel) -> DataFrame:
    m = model.meta
    row = [(float(m["mu"]), float(m["min_rating"]), float(m["max_rating"]), int(m["factors"]), int(m["epochs"]),
            float(m["lr"]), float(m["reg"]), int(m["seed"]))]
    return spark.createDataFrame(
        row, "mu double, min_rating double, max_rating double, factors int, epochs int, lr double, reg double, seed bigint"
    )


def model_fit_or_load(spark: SparkSession, base: str, config: JobConfig = DEFAULT, retrain: bool = False) -> DataFrame:
    return _meta_frame(spark, fit_or_load(spark, base, config, retrain=retrain))


def test_rmse(spark: SparkSession, base: str, model: sv.SvdppModel, config: JobConfig = DEFAULT) -> DataFrame:
    """n_test, RMSE of the model and of its bias part (the bias-only model fitted on
    the same training side) over the test rows."""
    _, split = split_triples(spark, base, config)
    test = split.where(F.col("is_test")).select("user_id", "item_id", "rating")
    m = model.meta
    bias_part = sv.Biases(m["mu"], model.users.select("user_id", "bias"), model.items.select("item_id", "bias"), 0)
    full = sv.rmse(sv.predict(model, test)).select("n", F.col("rmse").alias("rmse_model"))
    baseline = sv.rmse(sv.predict_biases(bias_part, test, (m["min_rating"], m["max_rating"]))).select(
        F.col("rmse").alias("rmse_bias_only")
    )
    a, b = full.first(), baseline.first()
    return spark.createDataFrame(
        [(int(a["n"]), a["rmse_model"], b["rmse_bias_only"])], "n_test bigint, rmse_model double, rmse_bias_only double"
    )


def svdpp_fit(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Fit SVD++ on the training side and store user, item and metadata tables at
    the model location (replacing any stored model), store the test RMSE beside
    them and return the stored item table. Later jobs load this model."""
    location = model_location(spark, base, config)
    ms.save_model(fit(spark, base, config), location)
    model = ms.load_model(spark, location)
    test_rmse(spark, base, model, config).write.mode("overwrite").parquet(f"{location}/test_rmse")
    return model.items


def svdpp_test_rmse(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    return test_rmse(spark, base, fit_or_load(spark, base, config), config)


def model_save_load(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Store the fitted model at a second location, load it and return its item table."""
    model = fit_or_load(spark, base, config)
    location = job_path(spark, "model_save_load", base, _config_key(config))
    ms.save_model(model, location)
    return ms.load_model(spark, location).items


def model_item_scores(model: sv.SvdppModel, items: DataFrame) -> DataFrame:
    """Cold-start estimate mu + b_i for each given item; items the model lacks get b_i = 0."""
    m = model.meta
    known = model.items.select("item_id", "bias")
    raw = F.lit(m["mu"]) + F.coalesce(F.col("bias"), F.lit(0.0))
    return items.select("item_id").distinct().join(known, "item_id", "left").select(
        "item_id", rc.clip(raw, m["min_rating"], m["max_rating"]).alias("score")
    )


def cohort_recommendations(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Top-k items per cohort by the fitted model's cold-start estimate."""
    model = fit_or_load(spark, base, config)
    candidates = rc.cohort_candidates(ratings_table(spark, base, config), config.exclude_items)
    return rc.top_k_items(candidates, model_item_scores(model, candidates), config.k, config.score_decimals)


def recommender_comparison(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Whether the fitted model is worth running: its lists, the baseline's and plain
    popularity on the same held-out first baskets."""
    model = fit_or_load(spark, base, config)
    ratings = ratings_table(spark, base, config)
    candidates = write_run_table(rc.cohort_candidates(ratings, config.exclude_items), "candidates")
    firsts, _ = stored_baskets(spark, base, config)
    cohorts = candidates.select(*COHORT_KEYS).distinct()
    ranked = {
        "popular": rc.most_popular_items(rc.cohort_item_popularity(ratings, config.purchase_label), config),
        "baseline": rc.cohort_top_items(candidates, rating_triples(ratings), config),
        "model": rc.top_k_items(candidates, model_item_scores(model, candidates), config.k, config.score_decimals),
    }
    lists = {name: rc.recommendation_lists(cohorts, items) for name, items in ranked.items()}
    return ev.compare_recommenders(firsts, lists, "popular", config.k)


def holdout_report(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Evaluation report with the fitted model's lists, also written as CSV."""
    firsts, cohorts = stored_baskets(spark, base, config)
    lists = rc.recommendation_lists(cohorts, cohort_recommendations(spark, base, config))
    report = ev.assemble_report(firsts, lists, neighbours_of_baskets(spark, base, firsts, config))
    path = job_path(spark, "holdout_report", base, "report")
    report.write.mode("overwrite").parquet(path)
    write_report_csv(spark.read.parquet(path), report_path(spark, base, "holdout_report"))
    return spark.read.parquet(path)


def evaluation_settings(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    """How far two choices move the evaluation: models trained on plain or on time-decayed
    ratings, and held-out segments with or without aliases. Each rating column has a stored
    model of its own."""
    top_items = {
        column: write_run_table(
            cohort_recommendations(spark, base, config.replace(rating_column=column)), f"top-items-{column}")
        for column in ("rating", "decayed_rating")}
    rows = []
    for aliases in (True, False):
        firsts, cohorts = stored_baskets(spark, base, config.replace(alias_holdout=aliases))
        for column, items in top_items.items():
            quality = ev.list_quality(ev.hit_rate(firsts, rc.recommendation_lists(cohorts, items)))
            rows.append(quality.select(F.lit(column).alias("rating_column"), F.lit(aliases).alias("alias_holdout"), "*"))
    return reduce(DataFrame.unionByName, rows)


def svdpp_predict(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    """The stored model's clipped estimate for every test-side rating row; buyers
    or items the model never saw fall back to the bias terms it has. The model is
    obtained first: a fit rewrites the ratings table the test rows are read from."""
    model = fit_or_load(spark, base, config)
    _, split = split_triples(spark, base, config)
    return sv.predict(model, split.where(F.col("is_test")).select("user_id", "item_id", "rating"))


def hit_rate_summary_model(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Headline figures of the fitted-model report beside those of the baseline report."""
    model = ev.hit_rate_summary(holdout_report(spark, base, config))
    baseline = ev.hit_rate_summary(baseline_report(spark, base, config))
    return model.select(F.lit("model").alias("ranking"), "*").unionByName(
        baseline.select(F.lit("baseline").alias("ranking"), "*")
    )
