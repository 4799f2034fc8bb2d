"""Statistical models: learned factor weights, risk, volatility, styles, anomaly detection and portfolio optimisation."""
