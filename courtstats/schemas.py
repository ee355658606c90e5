"""Column names, raw schemas and the fixed basketball vocabulary the jobs depend on."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 box score counts, in output order. Line tables spell the threes FG3/FG3A;
# the cleaned tables spell them 3FG/3FGA.
STATS = [
    "FGM", "FGA", "3FG", "3FGA", "FT", "FTA", "PTS", "ORebs", "DRebs",
    "Tot_Reb", "AST", "TO", "STL", "BLK", "Fouls",
]
RAW_STATS = [
    "FGM", "FGA", "FG3", "FG3A", "FT", "FTA", "PTS", "ORebs", "DRebs",
    "Tot_Reb", "AST", "TO", "STL", "BLK", "Fouls",
]
RAW_TO_STAT = dict(zip(RAW_STATS, STATS))

# The ten team ratings carried into the win-prediction table.
RATINGS = ["ORtg", "DRtg", "NetRtg", "OREB%", "DREB%", "FT%", "FTr", "3PAr", "STL%", "BLK%"]

# A game copy: one game folder in the tree.
PATH_FIELDS = ["Gender", "Year", "Division", "File_Team"]
GAME_KEY = ["Gender", "Year", "Division", "File_Team", "Date"]

# Columns shared by the three line tables: the file, its line and when that delivery landed.
LINE_META = ["source_file", "line_no", "arrived_at"]

# Raw file columns, in file order (box score header spells Tot_Reb as "Tot Reb").
RAW_BOX_COLUMNS = ["Date", "Time", "Period", "Team", "Player", "Pos", "MP"] + RAW_STATS
RAW_PLAY_COLUMNS = [
    "Date", "Time", "Period", "TimeLeft", "Score", "Team", "Player", "Status",
    "Action", "Shot_Clock", "Lineup", "Lineup_Time",
]

RAW_BOX_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_BOX_COLUMNS[:7]]
    + [T.StructField(c, T.IntegerType()) for c in RAW_STATS]
)
RAW_PLAY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_PLAY_COLUMNS[:9]]
    + [T.StructField("Shot_Clock", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in RAW_PLAY_COLUMNS[10:]]
)
_META_FIELDS = [
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
]
BOX_LINES_SCHEMA = T.StructType(_META_FIELDS + RAW_BOX_SCHEMA.fields)
PLAY_LINES_SCHEMA = T.StructType(_META_FIELDS + RAW_PLAY_SCHEMA.fields)
SCORE_LINES_SCHEMA = T.StructType(_META_FIELDS + [T.StructField("text", T.StringType())])

# File names inside a game folder.
BOX_FILE = "Box Score - All (Parsed).csv"
PLAY_FILE = "Play by Play - All (Parsed).csv"
SCORE_FILE = "Score.csv"

# Play-by-play vocabulary. Comparisons are exact and case-sensitive.
MADE = "made"
MISSED = "missed"
ASSIST = "Assist"
TEAM_PLAYER = "TEAM"
TOTALS = "Totals"
SUBSTITUTIONS = ["Enters Game", "Leaves Game"]

# Points a made shot is worth, by action.
SHOT_POINTS = {
    "Three Point Jumper": 3,
    "Two Point Jumper": 2,
    "Layup": 2,
    "Dunk": 2,
    "Tip In": 2,
    "Free Throw": 1,
}
SHOT_ACTIONS = list(SHOT_POINTS)
FIELD_GOAL_ACTIONS = [a for a in SHOT_ACTIONS if a != "Free Throw"]
# Shots an assist can be credited to (tip-ins are not).
ASSISTABLE_ACTIONS = ["Three Point Jumper", "Two Point Jumper", "Layup", "Dunk"]

# Every action a play-by-play line may carry.
KNOWN_ACTIONS = [
    "Three Point Jumper", "Two Point Jumper", "Layup", "Dunk", "Tip In", "Free Throw",
    "Assist", "Defensive Rebound", "Offensive Rebound", "Deadball Rebound", "Turnover",
    "Steal", "Block", "Foul", "Timeout", "Enters Game", "Leaves Game",
]

# Regulation minutes still to play after a period ends; any other period (overtime) gives 0.
MINUTES_AFTER_PERIOD = {"1st Period": 30, "2nd Period": 20, "1st Half": 20, "3rd Period": 10}

# Start of each regulation period in elapsed game seconds, and its length.
PERIOD_START_SECONDS = {
    "1st Half": (0, 1200),
    "2nd Half": (1200, 1200),
    "1st Period": (0, 600),
    "2nd Period": (600, 600),
    "3rd Period": (1200, 600),
    "4th Period": (1800, 600),
}
REGULATION_SECONDS = 2400
OVERTIME_SECONDS = 300
