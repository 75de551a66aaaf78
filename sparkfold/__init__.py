"""sparkfold: Spark-native analytics jobs.

Relational reporting over an order/line-item star schema, event analytics,
and a card-payment gateway pipeline (ingestion, currency conversion, fee
pricing, settlement reconciliation, account change data capture), written as
DataFrame plans so that Catalyst and adaptive execution choose the physical
strategy.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
