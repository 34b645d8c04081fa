"""Statistical and ML models: forecasts, scores, segments and recommendations."""
