"""CLI entry point for the table-level reports: `python -m wattloom.llm JOB INPUT_DIR [options]`."""

from wattloom.catalog import discover_jobs
from wattloom.cli import main
from wattloom.llm import reports

raise SystemExit(main(offered=discover_jobs(reports)))
