"""Column names for reported metrics and derived features."""

ZONE_DATE_KEY = ("zone", "date")
REPORT_KEY = ("zone", "date", "metric")

CONFIRMED = "cumulative_confirmed_cases"
CONFIRMED_DEATHS = "cumulative_confirmed_deaths"
SUSPECTED = "cumulative_suspected_cases"
SUSPECTED_DEATHS = "cumulative_suspected_deaths"
NEW_CONFIRMED = "new_confirmed_cases"
NEW_SUSPECTED = "new_suspected_cases"
PROXIMITY = "min_minutes_to_active_zone"

# Situation report metrics, sorted by name. "poe" stands for point of entry (a border post).
METRICS = (
    "contacts_seen",
    "cumulative_confirmed_cases",
    "cumulative_confirmed_deaths",
    "cumulative_contacts_isolated",
    "cumulative_contacts_traced",
    "cumulative_suspected_cases",
    "cumulative_suspected_deaths",
    "hosp_escaped",
    "hospitalised",
    "in_bed_previous_day",
    "national_cumulative_confirmed_cases",
    "national_cumulative_confirmed_deaths",
    "national_cumulative_recovered_cases",
    "national_cumulative_suspected_cases",
    "national_cumulative_suspected_deaths",
    "national_suspected_cases_in_isolation",
    "national_suspected_cases_under_investigation",
    "new_confirmed_cases",
    "new_contacts_isolated",
    "new_contacts_listed",
    "new_hosp_admissions",
    "new_hosp_detainees",
    "new_hosp_other",
    "new_suspected_cases",
    "new_suspected_deaths",
    "total_poe_hand_washing",
    "total_poe_passed",
    "total_poe_refused_hand_washing",
    "total_poe_refused_screening",
    "total_poe_sanitised",
    "total_poe_screened",
)

# File stems of the response indicators. Those ending in _en are English duplicates of another indicator.
RESPONSE_INDICATORS = (
    "response__case_management",
    "response__community_engagement",
    "response__community_engagement_en",
    "response__coordination",
    "response__coordination_en",
    "response__laboratory",
    "response__logistics",
    "response__safe_burials",
)

# File stems of the short-trip mobility metrics.
MOBILITY_STEMS = (
    "mobility_short_trips__east_subscriber_days_followup_20260608",
    "mobility_short_trips__east_subscriber_days_prior_20260503",
    "mobility_short_trips__north_subscriber_days_followup_20260608",
    "mobility_short_trips__north_subscriber_days_prior_20260503",
    "mobility_short_trips__outflow_20260430",
    "mobility_short_trips__outflow_20260507",
    "mobility_short_trips__outflow_20260514",
    "mobility_short_trips__outflow_20260521",
    "mobility_short_trips__outflow_20260524",
)

# Mappings from file stem to column name.
MOBILITY_COLUMNS = {stem: stem.replace("__", "_") for stem in MOBILITY_STEMS}
POPULATION_COLUMNS = {
    "population__pop_count": "pop_count",
    "population__pop_density": "pop_density",
}

# The latest snapshot of each mobility metric. Older snapshots carry nearly the same signal.
LATEST_MOBILITY = (
    "mobility_short_trips_east_subscriber_days_followup_20260608",
    "mobility_short_trips_north_subscriber_days_followup_20260608",
    "mobility_short_trips_outflow_20260524",
)

# Columns that the models require in the final training table.
MODELLING_COLUMNS = (
    CONFIRMED,
    SUSPECTED,
    SUSPECTED_DEATHS,
    NEW_CONFIRMED,
    NEW_SUSPECTED,
    PROXIMITY,
    *LATEST_MOBILITY,
    "pop_count",
    "pop_density",
)

RATE_COUNT_COLUMNS = (NEW_SUSPECTED, NEW_CONFIRMED, SUSPECTED, CONFIRMED)
ANOMALY_FEATURES = (
    *(f"{count_col}_rate" for count_col in RATE_COUNT_COLUMNS),
    SUSPECTED_DEATHS,
    PROXIMITY,
    *LATEST_MOBILITY,
    "pop_density",
    "rt_proxy",
)

ONSET_FEATURES = (
    CONFIRMED,
    "days_since_first_case",
    "pop_density",
    "travel_time_to_epicenter",
)
ONSET_LABEL = "target_outbreak_next_7d"
