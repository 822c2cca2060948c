"""DataFrame operators: cleaning, star schema, KPIs, trends, actions,
forecasts and pricing."""
