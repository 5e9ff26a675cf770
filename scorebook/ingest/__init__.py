"""Transform parsed documents into table rows: keys, players, data quality and version history."""
