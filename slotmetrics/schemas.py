"""Input table schemas and fact table column groups."""

COUNT_METRICS = ("requests", "impressions", "clicks")
SUMMED_METRICS = (*COUNT_METRICS, "revenue")
METRICS = ("requests", "rate", "impressions", "clicks", "revenue")

FACT_KEY = ("ds", "pid")
FACT_VALUES = ("slot_name", *METRICS)
REPORT_COLUMNS = (*FACT_KEY, *FACT_VALUES)
FACT_COLUMNS = ("id", *REPORT_COLUMNS, "create_time")
REQUIRED_FACT_COLUMNS = ("id", *FACT_KEY, "create_time")

# Maximum length, in characters, of each string column in the fact table.
MAX_COLUMN_LENGTHS = {
    "ds": 32,
    "pid": 64,
    "slot_name": 255,
    **dict.fromkeys(METRICS, 32),
}

RESPONSE_KEY = ("run_id", "slot_pos")
ITEM_KEY = (*RESPONSE_KEY, "item_pos")

# Responses come from the warehouse's own fetches or from the input table. Run ids are unique only within a source.
CYCLE_SOURCE = "cycle"
LANDED_SOURCE = "landed"
# Columns that identify the response item a fact's values came from.
PROVENANCE_COLUMNS = (
    "source",
    "account_id",
    "run_id",
    "started",
    "slot_pos",
    "item_pos",
)

FACT_VALUES_SCHEMA = ", ".join(f"{name} string" for name in FACT_VALUES)
FACTS_SCHEMA = (
    f"id bigint, ds string, pid string, {FACT_VALUES_SCHEMA}, create_time bigint"
)
RESPONSES_SCHEMA = (
    "run_id bigint, slot_pos int, account_id bigint, started timestamp_ntz, landed_at timestamp_ntz, "
    "request_day date, pid string, body string, error string"
)

INPUT_TABLES = {
    "slot_facts": FACTS_SCHEMA,
    "publisher_rules": "rule_pos bigint, keyword string",
    "responses": RESPONSES_SCHEMA,
    "dump_lines": "dump_id bigint, line_no int, line_text string",
    "slots": "account_id bigint, slot_pos int, pid string",
    "setting_posts": "post_id bigint, account_id bigint, posted_at timestamp_ntz, route string, form_text string",
    "run_log": "seq bigint, account_id bigint, started timestamp_ntz, status string",
    "tab_urls": "snapshot_id bigint, tab_pos int, url string",
    "session_pairs": "session_id bigint, pair_pos int, pair_name string, pair_value string",
}
