"""Generic DataFrame operators for warehouse loads, with no flight- or weather-specific logic."""
