"""Models trained on the fact table to provide signals alongside the rule-based checks."""

from nightledger.plans.models.anomalies import payment_anomaly_model
from nightledger.plans.models.decline import decline_risk_model
from nightledger.plans.models.forecast import terminal_volume_forecast
from nightledger.plans.models.segments import card_segments

__all__ = [
    "card_segments",
    "decline_risk_model",
    "payment_anomaly_model",
    "terminal_volume_forecast",
]
