"""Jobs that process yearly energy consumption exports and join them with the activity codes."""
