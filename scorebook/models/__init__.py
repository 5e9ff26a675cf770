"""Rating, clustering and forecasting models trained on the stored tables."""
