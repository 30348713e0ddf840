"""Reading the site database's tables and storing label tables."""
