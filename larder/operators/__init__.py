"""DataFrame operators: cleaning, summaries, approximate summaries, forecasting and replenishment."""
