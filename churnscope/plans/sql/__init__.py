"""Reference SQL (DuckDB dialect) stating what several reports return, one file per
report, named after it. Tests compare each report with its SQL over the same tables."""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent

#: Reports that return the same rows as another one.
SAME_AS = {"ingest_activity_logs": "normalize_activity", "stream_activity_ingest": "normalize_activity",
           "stream_feature_daily_users": "feature_daily_users", "export_analysis_dataset": "analysis_dataset"}


def reference_sql() -> dict[str, str]:
    """``{report name: SQL text}`` for every ``.sql`` file in this folder and its equals."""
    found = {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
    # ``{name}`` stands for the rows of another report.
    found = {name: re.sub(r"\{([a-z]\w+)\}", lambda m: f"({found[m[1]]})", text) for name, text in found.items()}
    found["stream_activity_sessions"] = f"SELECT * EXCLUDE (session_no) FROM ({found['activity_sessions']})"
    return found | {name: found[other] for name, other in SAME_AS.items()}
