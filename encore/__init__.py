"""encore: a PySpark engine for music-app listening data.

It loads raw JSON event logs and a song catalog into typed staging tables,
builds a star schema (a song-play fact with user, song, artist and time
dimensions), checks the tables against their declared constraints, stores them
with a bucketed and sorted layout, and answers analytic questions about
sessions, listeners and songs. Everything is expressed with DataFrames so that
Catalyst plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
