"""DuckDB SQL for the facts appended by the streaming warehouse load, excluding generated keys."""

from pricehouse.plans.daily_sql import loaded_facts_sql

ALL_DAYS_FACTS = f"SELECT * EXCLUDE (volume, rating) FROM ({loaded_facts_sql()})"

RATED_FACTS = f"SELECT * EXCLUDE (valid_to) FROM ({loaded_facts_sql(paired=True)})"
