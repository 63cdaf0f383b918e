"""Statistical models of incidence and travel. Data is aggregated in Spark; only coefficients reach the driver."""
