"""Reports on punctuality, weather, aircraft and the route network."""
