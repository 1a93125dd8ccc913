WITH $quotes
FROM added
