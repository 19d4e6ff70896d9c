"""Analytics over the readings table, each a DataFrame-to-DataFrame function."""
