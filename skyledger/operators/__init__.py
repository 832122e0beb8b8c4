"""Generic DataFrame operators, parameterised by column name and free of weather-specific logic."""
