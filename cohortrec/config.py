"""Job parameters.

Every list, label and weight the job relies on is a parameter here, so a team
can retarget the job at other feeds, segments or cities without code changes.
"""

from __future__ import annotations

from dataclasses import dataclass


def _frozen_map(pairs: dict) -> tuple:
    return tuple(pairs.items())


@dataclass(frozen=True)
class JobConfig:
    # Events and purchases count from January 1 of this year (UTC).
    min_year: int = 2023
    # Buyers are active when their recorded last order falls in this year; None keeps everyone.
    active_year: int | None = 2023
    # Take the last order times from the accounts that refresh_last_order_times published.
    refreshed_accounts: bool = False
    # Feed name -> interaction label.
    feed_labels: tuple = _frozen_map({
        "cart_add": "add-to-cart",
        "category_quick_add": "add-to-cart",
        "item_view": "View",
        "search_quick_add": "search",
    })
    purchase_label: str = "Purchase"
    # Buyers to hold out, as (number, seed) of a draw that draw_holdout_users published;
    # None takes the given holdout_users table.
    holdout_draw: tuple | None = None
    # Interaction labels kept in the enriched log and all that builds on it; None keeps all.
    event_types: tuple | None = None
    # Raw segment labels of accounts that are not customers.
    denied_segments: tuple = ("Internal QA Accounts", "Demo Van")
    # Raw sub-type segment label -> parent segment.
    segment_aliases: tuple = _frozen_map({
        "Grocery Stores - Kiosk": "Grocery Stores",
        "Semi Wholesale": "Wholesale",
        "Wholesale (Key Account)": "Wholesale",
        "Wholesale & Retail": "Wholesale",
    })
    # Raw city labels left out of training.
    denied_cities: tuple = ("Northport", "Riverton", "Eastvale")
    # Normalized event type -> implicit rating.
    event_ratings: tuple = _frozen_map({
        "purchase": 5.0,
        "add-to-cart": 4.0,
        "view": 3.0,
        "search": 2.0,
    })
    # Exponential weight per second of absolute event time.
    decay_rate: float = 1e-9
    # Fold held-out buyers' sub-type segments into their parent, as training always does.
    alias_holdout: bool = True
    # Rating given to every held-out order line.
    holdout_rating: float = 5.0
    # Recommendation list length and items never recommended (0 stands for a missing item).
    k: int = 10
    exclude_items: tuple = (0,)
    # Damping of the item-bias baseline score: mu + sum(r - mu) / (damping + n_i).
    damping: float = 10.0
    score_decimals: int = 6
    # Neighbours kept per item and the rounding used to rank them.
    neighbours: int = 20
    similarity_decimals: int = 9
    # Orders with more distinct items than this are split across several join tasks
    # when item pairs are formed, so one huge basket never lands in a single task.
    pair_split_items: int = 256
    # Column of the ratings table that the models train on and take their rating scale from.
    rating_column: str = "rating"
    # Seeded split of rating pairs.
    seed: int = 42
    test_fraction: float = 0.2
    # Regularization of the bias-only model (absolute L2 weights).
    bias_reg_user: float = 15.0
    bias_reg_item: float = 10.0
    # Alternating updates stop when no bias moves by more than this; the
    # remaining error is of the same order, well inside 1e-4.
    bias_tolerance: float = 1e-6
    bias_max_iterations: int = 200
    # Plain sweeps before over-relaxation; their change ratio sets the factor.
    bias_plain_sweeps: int = 4
    # SVD++ settings.
    factors: int = 20
    epochs: int = 20
    lr: float = 0.5
    reg: float = 0.02
    init_std: float = 0.1
    validation_fraction: float = 0.1
    # Further epochs over all training pairs, once the validation slice has done its work.
    refit_epochs: int = 5

    def feed_label_map(self) -> dict:
        return dict(self.feed_labels)

    def segment_alias_map(self) -> dict:
        return dict(self.segment_aliases)

    def event_rating_map(self) -> dict:
        return dict(self.event_ratings)

    def replace(self, **changes) -> "JobConfig":
        from dataclasses import replace

        return replace(self, **changes)


DEFAULT = JobConfig()
