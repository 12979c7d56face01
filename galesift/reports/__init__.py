"""Reports on outlier flags, feeds, power curves, weather and detector tuning."""
