"""Models of churn, usage and demand.

Predictive models are trained on the data available at a cutoff date and log their holdout
performance alongside a simple baseline that they are expected to match or beat.
"""

from lodgemart.models.anomalies import usage_anomaly_model
from lodgemart.models.churn_risk import churn_risk_model
from lodgemart.models.forecast import reservation_forecast
from lodgemart.models.next_channel import next_channel_recommendation
from lodgemart.models.product_effect import product_effect_on_churn
from lodgemart.models.segments import channel_mix_segments

__all__ = [
    "channel_mix_segments",
    "churn_risk_model",
    "next_channel_recommendation",
    "product_effect_on_churn",
    "reservation_forecast",
    "usage_anomaly_model",
]
