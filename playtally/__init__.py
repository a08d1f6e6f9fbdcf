"""Track game player counts with Spark.

Responses from a details service and a player-count service are landed, validated and loaded into a
store of games, genres and hourly samples. Reports, audits, live views and models read that store.
"""

__version__ = "0.1.0"
