"""Exact and approximate reports on clients and turnover."""

from nightledger.plans.analytics.enrichment import transactions_enriched
from nightledger.plans.analytics.portfolio import (
    client_portfolio,
    expiry_watchlist,
    payments_left_chain,
)
from nightledger.plans.analytics.screening import approx_blacklist_screen
from nightledger.plans.analytics.turnover import (
    approx_active_cards,
    approx_amount_quantiles,
    approx_heavy_hitters,
    turnover_rollup,
)

__all__ = [
    "approx_active_cards",
    "approx_amount_quantiles",
    "approx_blacklist_screen",
    "approx_heavy_hitters",
    "client_portfolio",
    "expiry_watchlist",
    "payments_left_chain",
    "transactions_enriched",
    "turnover_rollup",
]
