"""Rating, forecasting and clustering models fitted to the race fact tables."""
