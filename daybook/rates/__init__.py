"""Build the exchange rate table, refresh it from landed feeds, and convert currencies."""
