"""Statistical models of delays, cancellations and weather."""
