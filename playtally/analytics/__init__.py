"""Analytics beyond the dashboard: rankings, trends, genres, studios and prices."""
