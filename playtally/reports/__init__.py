"""Dashboard aggregations by hour of day, game, weekday and genre."""
