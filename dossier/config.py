"""Parameters of the load and backfill jobs.

No operator reads the clock or the environment: the run date, exclusion
lists, markers and keys all arrive through these objects.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

DEFAULT_PDF_MARKER = "formatType=4&"
DEFAULT_GRID_ID = "research_results_grid"
DEFAULT_PLACEHOLDER_TICKER = "D_OLD%"
# A country whose portal header uses another spelling: requested name, header value.
DEFAULT_COUNTRY_ALIASES = (("South Korea", "Korea, South"),)
PAYLOAD_EXTENSIONS = ("pdf", "html", "htm", "docx", "xlsx")


@dataclass(frozen=True)
class LoadParams:
    """How a daily load picks rows from pages or grid rows."""

    as_of: dt.date
    countries: tuple[str, ...] | None = None
    lookback_days: int = 2
    blocked_contributors: tuple[str, ...] = ()
    pdf_marker: str = DEFAULT_PDF_MARKER
    grid_id: str = DEFAULT_GRID_ID
    country_aliases: tuple[tuple[str, str], ...] = DEFAULT_COUNTRY_ALIASES
    strict_scope: bool = False
    # Limit the load to companies on this saved list (needs the watchlist table).
    watch_list: str | None = None
    # Reproduce the portal scan that stops at the first report already held:
    # rows listed after it in the same capture run are not loaded.
    stop_at_known: bool = False


@dataclass(frozen=True)
class BackfillParams:
    """Which catalog rows may be backfilled."""

    start_date: dt.date
    excluded_contributors: tuple[str, ...] = ()
    excluded_version_ids: tuple[int, ...] = ()
    n: int = 0
