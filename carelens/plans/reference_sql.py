"""Reference SQL for results that plain SQL can state.

Each ``sql/<name>.sql`` file states one result over the raw extracts,
registered as views under their table names. A ``{name}`` placeholder stands
for another file's query, so shared steps are written once. The tests run
these statements in an embedded SQL engine and compare with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Extra placeholders: the per-year annualisation of the provider metrics, and the month of a pathway's baseline.
PARAMETERS = {
    "org_level_predictors": {"per_year": "/ 12"},
    "org_level_predictors_annualised": {"per_year": "* 12"},
    "outcomes_and_predictors": {"baseline_month": "CAST(date_trunc('month', first_contact) AS DATE)"},
    "outcomes_and_predictors_earlier_baseline": {"baseline_month":
        "(SELECT max(RecordStartDate) FROM init WHERE init.PathwayID = pi.PathwayID AND RecordStartDate <= pi.first_contact)"},
}
# Results that share another result's statement with other parameters.
ALIASES = {"org_level_predictors_annualised": "org_level_predictors",
           "outcomes_and_predictors_earlier_baseline": "outcomes_and_predictors"}

_PLACEHOLDER = re.compile(r"\{([a-z_0-9]+)\}")


def available() -> list[str]:
    return sorted([p.stem for p in SQL_DIR.glob("*.sql")] + list(ALIASES))


def reference_sql(name: str) -> str:
    """The statement of one result, with its placeholders expanded."""
    params = PARAMETERS.get(name, {})
    text = (SQL_DIR / f"{ALIASES.get(name, name)}.sql").read_text()

    def expand(match: re.Match) -> str:
        key = match.group(1)
        if key in params:
            return params[key]
        return reference_sql(key)

    return _PLACEHOLDER.sub(expand, text).strip().rstrip(";")
