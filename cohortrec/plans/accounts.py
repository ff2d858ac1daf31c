"""Tables about buyers that jobs publish for other jobs: accounts with corrected last order
times, and the buyers drawn to be held out."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cohortrec.config import DEFAULT, JobConfig
from cohortrec.operators import audits as au
from cohortrec.operators.holdout import draw_buyers
from cohortrec.plans.workspace import job_path, write_run_table, write_table
from cohortrec.sources.tables import Sources, load_sources
from cohortrec.streaming.tables import BucketTable, read_if_exists


def _published(spark: SparkSession, base: str) -> BucketTable:
    """One bucket: each refresh replaces the table at once, and readers see the old one until then."""
    return BucketTable(job_path(spark, "refresh_last_order_times", base, "buyer_accounts"), ("user_id",), buckets=1)


def refresh_last_order_times(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Publish the accounts with the last order times that the orders show, and return how
    each stored time compares. The given table stays as it is; jobs read the published one
    with ``JobConfig.refreshed_accounts``."""
    s = load_sources(spark, base)
    times = write_run_table(au.last_order_times(s.buyer_accounts, s.buyer_orders), "last-order-times")
    _published(spark, base).merge(au.with_actual_times(times).select(s.buyer_accounts.columns), lambda _, new: new)
    return au.compare_order_times(times, config)


def refreshed_accounts(spark: SparkSession, base: str) -> DataFrame:
    found = _published(spark, base).read(spark)
    if found is None:
        raise ValueError("no refreshed accounts: run refresh_last_order_times first")
    return found


def _draw_path(spark: SparkSession, base: str, buyers: int, seed: int) -> str:
    return job_path(spark, "draw_holdout_users", base, f"{buyers}-{seed}")


def draw_holdout_users(spark: SparkSession, base: str, buyers: int = 30, seed: int = 42) -> DataFrame:
    """Draw random buyers to keep out of training, and publish them. Jobs hold them out in
    place of the given ones with ``JobConfig(holdout_draw=(buyers, seed))``."""
    s = load_sources(spark, base)
    drawn = draw_buyers(s.buyer_accounts, s.buyer_orders, s.order_products, buyers, seed)
    return write_table(drawn, _draw_path(spark, base, buyers, seed))


def drawn_holdout_users(spark: SparkSession, base: str, buyers: int, seed: int) -> DataFrame:
    found = read_if_exists(spark, _draw_path(spark, base, buyers, seed))
    if found is None:
        raise ValueError(f"no draw of {buyers} buyers with seed {seed}: run draw_holdout_users first")
    return found


def job_sources(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> Sources:
    """The source tables, with the published accounts and held-out buyers that the
    configuration asks for."""
    sources = load_sources(spark, base)
    if config.refreshed_accounts:
        sources = replace(sources, buyer_accounts=refreshed_accounts(spark, base))
    if config.holdout_draw:
        sources = replace(sources, holdout_users=drawn_holdout_users(spark, base, *config.holdout_draw))
    return sources
