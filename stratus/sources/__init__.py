"""Reading the landed tables and expanding poller configurations."""
