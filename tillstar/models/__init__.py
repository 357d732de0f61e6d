"""Statistical models that quantify the findings: regression, clustering, loss risk and forecasting."""
