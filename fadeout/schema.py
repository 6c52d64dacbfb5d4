"""Shared schemas and constants for the event log, page names and feature matrix."""

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

# Event fields as (column name in the stored log, field name in raw files, data type).
EVENT_FIELDS = (
    ("user_id", "userId", StringType()),
    ("session_id", "sessionId", LongType()),
    ("ts", "ts", LongType()),
    ("page", "page", StringType()),
    ("auth", "auth", StringType()),
    ("level", "level", StringType()),
    ("gender", "gender", StringType()),
    ("first_name", "firstName", StringType()),
    ("last_name", "lastName", StringType()),
    ("location", "location", StringType()),
    ("user_agent", "userAgent", StringType()),
    ("registration", "registration", LongType()),
    ("artist", "artist", StringType()),
    ("song", "song", StringType()),
    ("length", "length", DoubleType()),
    ("status", "status", LongType()),
)
EVENT_SCHEMA = StructType(
    [StructField(column, dtype) for column, _, dtype in EVENT_FIELDS]
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)
# Columns required in every event file.
KEY_COLUMNS = ("user_id", "ts", "page")

# Session IDs are reused, so the key includes the user ID. A user's null session IDs count as one session.
SESSION_KEY = ("user_id", "session_id")

SONG_COLUMNS = ("artist", "song", "length")
PROFILE_COLUMNS = (
    "first_name",
    "last_name",
    "gender",
    "location",
    "registration",
    "user_agent",
)
CATEGORY_COLUMNS = (
    "user_id",
    "artist",
    "auth",
    "page",
    "location",
    "registration",
    "song",
    "user_agent",
    "gender",
    "level",
)

# Page values that identify specific event types.
SONG_PAGE = "NextSong"
ADVERT_PAGE = "Roll Advert"
ERROR_PAGE = "Error"
SUBMIT_UPGRADE_PAGE = "Submit Upgrade"
SUBMIT_DOWNGRADE_PAGE = "Submit Downgrade"
CANCEL_PAGE = "Cancel"
CANCELLATION_PAGE = "Cancellation Confirmation"

# Per-session mean features, in feature file column order, mapped to the page each one counts.
# The artist feature counts distinct artists instead of page events.
ARTIST_FEATURE = "avg_num_of_artists_per_session"
MEAN_FEATURES = {
    "avg_num_of_add_to_playlist_per_session": "Add to Playlist",
    "avg_num_of_addfriends_per_session": "Add Friend",
    "avg_num_of_adverts_per_session": ADVERT_PAGE,
    ARTIST_FEATURE: None,
    "avg_num_of_songs_per_session": SONG_PAGE,
    "avg_num_of_thumbs_down_per_session": "Thumbs Down",
    "avg_num_of_thumbs_up_per_session": "Thumbs Up",
    "avg_num_of_times_settings_changed_per_session": "Save Settings",
    "average_number_of_visits_to_the_about_page_per_session": "About",
    "average_number_of_visits_to_the_help_page_per_session": "Help",
    "avg_num_of_visits_to_home_per_session": "Home",
    "avg_num_of_visits_to_the_settings_page_per_session": "Settings",
    "avg_num_of_visits_to_upgrade_page": "Upgrade",
    "avg_number_of_errors_per_session": ERROR_PAGE,
    "avg_number_of_visits_to_downgrade_page": "Downgrade",
}

# Count features, ordered and mapped the same way. The level feature counts level changes instead of page events.
LEVEL_FEATURE = "num_times_user_changed_levels"
COUNT_FEATURES = {
    LEVEL_FEATURE: None,
    "num_of_downgrades_submitted": SUBMIT_DOWNGRADE_PAGE,
    "num_of_upgrades_submitted": SUBMIT_UPGRADE_PAGE,
}

FEATURES = (*MEAN_FEATURES, *COUNT_FEATURES)
MEAN_PAGES = tuple(page for page in MEAN_FEATURES.values() if page)
COUNT_PAGES = tuple(page for page in COUNT_FEATURES.values() if page)

MATRIX_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("churned", LongType()),
        *(StructField(name, DoubleType()) for name in MEAN_FEATURES),
        *(StructField(name, LongType()) for name in COUNT_FEATURES),
        StructField("gender", StringType()),
    ]
)
MATRIX_COLUMNS = tuple(MATRIX_SCHEMA.names)
