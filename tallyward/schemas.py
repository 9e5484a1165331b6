"""Explicit schemas for the archive tables. Nothing is inferred, so ids such as 09021 keep leading zeros."""

CATALOG_ENTRIES = "election_key string, entry_json string"
PAGE_LABELS = "election_key string, label_text string"
ELECTION_PAGES_SCHEMA = f"{PAGE_LABELS}, html string"
CATALOG_PATCHES_SCHEMA = "patch_id bigint, election_key string, patch_kind string, race_key string, patch_text string"

# A row holds a whole file if lines_before is null, and one file part otherwise; see `sources.loose_files`.
_FILE_PART_FIELDS = "file_text string, lines_before bigint, opening_lines array<string>"
RAW_CONTEST_FILES_SCHEMA = f"file_path string, {_FILE_PART_FIELDS}"
CONTEST_FILES_SCHEMA = f"file_path string, modified_at timestamp, {_FILE_PART_FIELDS}"

LAYER_YEARS_SCHEMA = "file_path string, valid_from_year int, valid_to_year int"
BOUNDARY_LAYERS_SCHEMA = f"{LAYER_YEARS_SCHEMA}, file_text string, lines_before bigint"
FEATURE_LINES_EXTENSION = ".geojsonl"

PRECINCT_REPORTS_SCHEMA = (
    "report_id bigint, election_id bigint, contest_id bigint, precinct_id string, reported_at timestamp, "
    "received_at timestamp, votes array<struct<option_name string, option_votes int>>"
)
REPORT_COUNTS_TYPE = "array<struct<option_name string, option_votes bigint>>"

RESULTS_SCHEMA = (
    "result_id bigint, year int, election_date string, election_id bigint, contest_id bigint, "
    "contest_name string, precinct_id string, ward string, precinct string, total_votes int, "
    "option_name string, option_votes int, option_percent double"
)
RESULT_COLUMNS = [field.split()[0] for field in RESULTS_SCHEMA.split(",")]

BOUNDARIES_SCHEMA = (
    "precinct_geometry_id bigint, precinct_id string, valid_from_year int, valid_to_year int, "
    "geometry_wkt string"
)
BOUNDARY_COLUMNS = [field.split()[0] for field in BOUNDARIES_SCHEMA.split(",")]

# Maps each turnout sheet column to its header in the published CSV file.
TURNOUT_SHEET_HEADERS = {
    "shape_leng": "shape_leng",
    "shape_area": "shape_area",
    "ward_preci": "ward_preci",
    "ward": "ward",
    "precinct": "precinct",
    "geometry_wkt": "geometry",
    "registered_voters": "Registered Voters",
    "ballots_cast": "Ballots Cast",
    "turnout": "Turnout",
    "ward_precinct": "ward_precinct",
}
TURNOUT_SHEET_SCHEMA = ", ".join(f"{column} string" for column in TURNOUT_SHEET_HEADERS)

# Contest ids are reused across elections, so a contest needs a composite key.
CONTEST_KEY = ["election_id", "contest_id"]
CONTEST_OPTION_KEY = [*CONTEST_KEY, "option_name"]
CONTEST_PRECINCT_KEY = [*CONTEST_KEY, "precinct_id"]
RESULT_KEY = [*CONTEST_PRECINCT_KEY, "option_name"]
ELECTION_PRECINCT_KEY = ["election_id", "precinct_id"]

# Option names that count voters instead of votes.
REGISTERED = "registered"
BALLOTS = "ballots"
TURNOUT_OPTIONS = [REGISTERED, BALLOTS]
