"""Reading the shop's tables and writing stored tables."""
