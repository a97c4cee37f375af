"""Statistical and ML models: population estimation, classification, clustering, recommendation and forecasting."""
