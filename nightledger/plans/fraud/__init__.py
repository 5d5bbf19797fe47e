"""Fraud rules, the fraud mart, and additional queries for fraud investigations."""

from nightledger.plans.fraud.cases import (
    blacklisted_clients,
    fraud_blacklist_effective,
    fraud_client_exposure,
    fraud_daily_summary,
    fraud_terminal_hotspots,
)
from nightledger.plans.fraud.mart import (
    fraud_contract,
    fraud_mart,
    fraud_passport,
    fraud_report_day,
)
from nightledger.plans.fraud.networks import (
    blacklist_proximity,
    client_identity_groups,
    client_near_duplicates,
    terminal_risk_propagation,
)
from nightledger.plans.fraud.patterns import (
    amount_outliers,
    card_velocity,
    fraud_amount_guessing,
    fraud_city_hop,
)

__all__ = [
    "amount_outliers",
    "blacklist_proximity",
    "blacklisted_clients",
    "card_velocity",
    "client_identity_groups",
    "client_near_duplicates",
    "fraud_amount_guessing",
    "fraud_blacklist_effective",
    "fraud_city_hop",
    "fraud_client_exposure",
    "fraud_contract",
    "fraud_daily_summary",
    "fraud_mart",
    "fraud_passport",
    "fraud_report_day",
    "fraud_terminal_hotspots",
    "terminal_risk_propagation",
]
