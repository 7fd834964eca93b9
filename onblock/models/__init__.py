"""Statistical models of delay: effects, forecasts, early warnings, clusters and level shifts."""
