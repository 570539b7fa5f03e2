"""Small raw inputs built by the tests.

Every name, title and id below is made up for the tests.
"""

from __future__ import annotations

import json

EVENT_KEYS = ("artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
              "level", "location", "method", "page", "registration", "sessionId", "song",
              "status", "ts", "userAgent", "userId")

BASE_TS = 1710720000000  # 2024-03-18 00:00:00 UTC


def event(**over) -> dict:
    row = {"artist": "Test Artist", "auth": "Logged In", "firstName": "Ada", "gender": "F",
           "itemInSession": 0, "lastName": "Lovel", "length": 200.5, "level": "free",
           "location": "Springfield, IL", "method": "PUT", "page": "NextSong",
           "registration": 1.5e12, "sessionId": 1, "song": "Song A", "status": 200,
           "ts": BASE_TS, "userAgent": "Mozilla/5.0 (Windows NT 10.0)", "userId": "7"}
    row.update(over)
    return row


def line(**over) -> str:
    return json.dumps(event(**over))


def song(**over) -> dict:
    row = {"num_songs": 1, "artist_id": "ARTEST0000000000A1", "artist_latitude": 40.1,
           "artist_longitude": -88.2, "artist_location": "Springfield", "artist_name": "Test Artist",
           "song_id": "SOTEST0000000000A1", "title": "Song A", "duration": 200.5, "year": 2001}
    row.update(over)
    return row


def lines_frame(spark, bodies, file="log_data/2024/03/2024-03-18-events.json"):
    return spark.createDataFrame([(file, i + 1, b) for i, b in enumerate(bodies)],
                                 "file string, line_no int, body string")


def files_frame(spark, bodies):
    return spark.createDataFrame([(f"song_data/A/B/C/TR{i:04d}.json", b)
                                  for i, b in enumerate(bodies)], "file string, body string")
