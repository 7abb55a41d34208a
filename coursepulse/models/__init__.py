"""Jobs that train models on the event table: risk, recommendations, segments and forecasts."""
