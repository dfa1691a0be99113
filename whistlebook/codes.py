"""Match feed codes and their mappings to warehouse labels."""

# The results site's source name in the raw table, and the URL prefix that precedes a match slug.
DEFAULT_SOURCE = "liga.example"
MATCH_URL_PREFIX = "https://liga.example/partido/"

# Status of a finished match.
PLAYED_STATUS = "FullTime"

# Role IDs of match officials.
MAIN_REFEREE_ROLE = 5
VIDEO_REFEREE_ROLE = 9

# Card types, by event kind.
YELLOW = "amarilla"
SECOND_YELLOW = "segunda_amarilla"
STRAIGHT_RED = "roja_directa"
CARD_TYPES = {10: YELLOW, 11: SECOND_YELLOW, 12: STRAIGHT_RED}
SENDING_OFF_TYPES = (SECOND_YELLOW, STRAIGHT_RED)

# Event kinds in the goal collection. An own-goal event references the conceding team.
GOAL_COLLECTION = "goal"
SCORED_GOAL_KINDS = (1, 2)
OWN_GOAL_KIND = 3

# Penalty event kinds by collection, and the outcome of each kind.
PENALTY_KINDS = {GOAL_COLLECTION: (2,), "missedPenalty": (4, 5, 6)}
PENALTY_OUTCOMES = {2: "scored", 4: "missed", 5: "post", 6: "saved"}

# Video reviews: review type by event kind, and result by the feed's decision value.
REVIEW_COLLECTION = "var"
REVIEW_TYPES = {
    15: "gol",
    16: "gol",
    17: "penalti",
    18: "penalti",
    19: "tarjeta",
    20: "tarjeta",
    21: "tarjeta",
}
CARD_REVIEW_KINDS = (19, 20, 21)
PENALTY_NOT_GIVEN_KIND = 18
CONFIRMED = "confirmed"
CANCELLED = "cancelled"
UPHELD = "confirma"
OVERTURNED = "modifica"
REVIEW_RESULTS = {CONFIRMED: UPHELD, CANCELLED: OVERTURNED}

# Comment kinds that facts are extracted from, and the periods that have added time.
FOUL_COMMENT_KIND = 6
ADDED_TIME_COMMENT_KIND = 31
FIRST_HALF = "FirstHalf"
SECOND_HALF = "SecondHalf"

# All known feed codes.
KNOWN_EVENT_KINDS = (*range(1, 7), *range(10, 22))
KNOWN_COLLECTIONS = ("goal", "missedPenalty", "booking", "substitution", "var")
KNOWN_COMMENT_KINDS = (*range(1, 19), *range(20, 27), 28, 29, 31)

# Incident types reported by both feeds, mapped to (event kinds, comment kinds).
EVENT_AND_COMMENT_KINDS_BY_TOPIC = {
    "yellow": ((10,), (20,)),
    "second_yellow": ((11,), (22,)),
    "red": ((12,), (21,)),
    "goal": ((1, 2, 3), (8, 12, 29)),
    "missed_penalty": ((4, 5, 6), (14, 15)),
    "substitution": ((13, 14), (26,)),
    "review": (tuple(REVIEW_TYPES), (4,)),
}

# Warehouse labels for the home and away sides, and their feed equivalents.
HOME = "local"
AWAY = "visitante"
SIDES = {HOME: "home", AWAY: "away"}
OPPOSITE_SIDE = {HOME: AWAY, AWAY: HOME}
