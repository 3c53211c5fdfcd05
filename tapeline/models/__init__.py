"""Models trained on trade and candle data."""
