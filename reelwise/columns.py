"""Column names shared by the input and output tables."""

USER = "adventurer_id"
ITEM = "content_id"
PUBLISHER = "publisher_id"
PLAYLIST = "playlist_id"
SECONDS = "seconds_viewed"
RATIO = "watch_ratio"
DAY = "event_day_index"

STRENGTH = "strength"
NEIGHBOR = "neighbor_content_id"
NEIGHBOR_RANK = "neighbor_rank"
SIMILARITY = "similarity"
RANK = "rec_rank"
SCORE = "score"
MODEL = "model"
CLUSTER = "cluster"

NEIGHBOR_COLUMNS = (ITEM, NEIGHBOR, NEIGHBOR_RANK, SIMILARITY)
LIST_COLUMNS = (USER, RANK, ITEM, SCORE)
