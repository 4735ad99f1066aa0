"""Analytics over the full admission history: fatigue, length of stay, occupancy, estimates and forecasts."""
