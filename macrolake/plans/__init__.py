"""Jobs that write the lake: rerunnable partition loads, catalog, refresh and forecasting runs."""
