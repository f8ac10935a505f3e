"""Reading the shop tables and writing result tables."""
