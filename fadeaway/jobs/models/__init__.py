"""Jobs that fit, backtest and apply the forecasting models."""
