"""CLI entry point. Run with `python -m siltworks` or pass this file to spark-submit."""

from siltworks.cli import main

main()
